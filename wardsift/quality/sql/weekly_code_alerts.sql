WITH counts AS (
  SELECT code, date_trunc('week', serv_dt)::DATE AS week_start,
    count(DISTINCT patient_master_key) AS n
  FROM (SELECT *, unnest([diag_cd, diag_cd_2, diag_cd_3]) AS code FROM claims)
  WHERE patient_master_key BETWEEN 1 AND 1999999999 AND code IS NOT NULL
    AND serv_dt BETWEEN '2019-01-07' AND '2022-12-25'
  GROUP BY ALL
)
SELECT own.code, own.week_start, own.n AS patient_count,
  avg(coalesce(earlier.n, 0)) AS baseline_mean,
  greatest(stddev_samp(coalesce(earlier.n, 0)), 1) AS baseline_sd,
  own.n - baseline_mean > 3 * baseline_sd + 1e-9 AS alert
FROM (SELECT *, unnest(range(2, 10))::INT AS weeks_back FROM counts) own
LEFT JOIN counts earlier
  ON earlier.code = own.code AND earlier.week_start = own.week_start - 7 * weeks_back
WHERE own.week_start >= '2019-03-11'
GROUP BY own.code, own.week_start, own.n
