WITH s AS (
  SELECT DISTINCT *
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND hospital IS NOT NULL AND admission_date IS NOT NULL
    AND (separation_date IS NULL OR separation_date >= admission_date)
),
calendar AS (
  SELECT hospital,
    unnest(range(DATE '2019-01-01', DATE '2023-01-01', INTERVAL 1 DAY))::DATE AS census_date
  FROM (SELECT DISTINCT hospital FROM s)
)
SELECT hospital, census_date,
  count(*) FILTER (admission_date = census_date) AS admissions,
  count(*) FILTER (separation_date = census_date) AS separations,
  count(*) FILTER (
    admission_date <= census_date AND (separation_date IS NULL OR separation_date > census_date)
  ) AS occupied
FROM calendar JOIN s USING (hospital)
GROUP BY ALL
