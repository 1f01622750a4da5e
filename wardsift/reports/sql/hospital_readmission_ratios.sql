WITH s AS (
  SELECT DISTINCT *
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
),
discharges AS (
  SELECT *, EXISTS (
    FROM s b
    WHERE b.patient_master_key = a.patient_master_key AND b.hosp_from IS NULL
      AND b.admission_date - a.separation_date BETWEEN 1 AND 30
  )::INT AS readmitted
  FROM s a
  WHERE admission_date <= separation_date AND hosp_to IS NULL
),
rated AS (
  SELECT *, avg(readmitted) OVER (PARTITION BY age_year < 18, age_year < 65, cmg_mcc_label) AS rate
  FROM discharges
)
SELECT hospital, count(*) AS discharge_count, sum(readmitted)::BIGINT AS readmission_count,
  sum(rate) AS expected_count, sum(readmitted) / nullif(sum(rate), 0) AS observed_to_expected,
  sum(readmitted - rate) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS z_score
FROM rated
GROUP BY hospital
