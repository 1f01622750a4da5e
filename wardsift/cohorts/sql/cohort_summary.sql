WITH s AS (
  SELECT DISTINCT *, CASE
    WHEN age_year < 18 THEN 'under 18'
    WHEN age_year < 65 THEN '18-64'
    WHEN age_year >= 65 THEN '65+'
  END AS age_group
  FROM stays
  WHERE admission_date >= '2021-01-01' AND separation_date <= '2021-12-31'
    AND patient_master_key BETWEEN 1 AND 1999999999
),
cells AS (
  SELECT grouping(hospital, gender, age_group)::INT AS total_mask, hospital, gender, age_group,
    count(DISTINCT patient_master_key) AS patients, count(*) AS records
  FROM s
  GROUP BY CUBE (hospital, gender, age_group)
)
SELECT total_mask, hospital, gender, age_group,
  CASE WHEN patients >= 5 THEN patients END AS patient_count,
  CASE WHEN patients >= 5 THEN records END AS stay_count,
  patients < 5 AS suppressed
FROM cells
WHERE records > 0
