WITH s AS (
  SELECT DISTINCT *
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
)
SELECT a.dad_id, b.dad_id IS NOT NULL AS readmitted, b.dad_id AS readmission_dad_id,
  (b.admission_date - a.separation_date)::INT AS days_to_readmission,
  left(a.diag_code_1, 3) = left(b.diag_code_1, 3) AS same_diagnosis
FROM s a LEFT JOIN s b
  ON b.patient_master_key = a.patient_master_key AND b.hosp_from IS NULL
  AND b.admission_date - a.separation_date BETWEEN 1 AND 30
WHERE a.admission_date <= a.separation_date AND a.hosp_to IS NULL
QUALIFY row_number() OVER (PARTITION BY a.dad_id ORDER BY b.admission_date, b.dad_id) = 1
