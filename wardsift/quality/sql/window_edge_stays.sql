WITH s AS (
  SELECT DISTINCT *
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND admission_date <= separation_date
),
months AS (
  SELECT unnest(range(DATE '2019-01-01', DATE '2023-01-01', INTERVAL 1 MONTH))::DATE AS window_start
),
pairs AS (
  SELECT window_start, dad_id, admission_date < window_start AS earlier,
    separation_date > last_day(window_start) AS later
  FROM months
  LEFT JOIN s ON admission_date <= last_day(window_start) AND separation_date >= window_start
)
SELECT window_start, count(dad_id) AS overlapping,
  count(*) FILTER (NOT earlier AND NOT later) AS contained,
  count(*) FILTER (earlier AND NOT later) AS crosses_start,
  count(*) FILTER (NOT earlier AND later) AS crosses_end,
  count(*) FILTER (earlier AND later) AS crosses_both
FROM pairs
GROUP BY ALL
