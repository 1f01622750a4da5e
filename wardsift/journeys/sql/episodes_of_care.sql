WITH s AS (
  SELECT DISTINCT *
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND admission_date <= separation_date
),
starts AS (
  SELECT DISTINCT patient_master_key, admission_date AS episode_start
  FROM s
  WHERE NOT EXISTS (
    FROM s earlier
    WHERE earlier.patient_master_key = s.patient_master_key
      AND earlier.admission_date < s.admission_date
      AND s.admission_date - earlier.separation_date <= 1)
)
SELECT s.patient_master_key, episode_start, max(separation_date) AS episode_end,
  count(*) AS stay_count, count(DISTINCT hospital) AS hospital_count
FROM s ASOF JOIN starts
  ON s.patient_master_key = starts.patient_master_key AND admission_date >= episode_start
GROUP BY ALL
