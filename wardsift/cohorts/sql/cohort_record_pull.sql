WITH cohort AS (
  SELECT patient_master_key, min(admission_date) AS index_date
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND list_bool_or([c LIKE 'I21%' FOR c IN [*COLUMNS('^diag_code_')]])
  GROUP BY ALL
),
records AS (
  SELECT 'claims' AS dataset, msp_id AS record_id, patient_master_key, serv_dt AS day, expd_amt
  FROM claims
  UNION
  SELECT 'stays', dad_id, patient_master_key, admission_date, NULL FROM stays
)
SELECT dataset, record_id, patient_master_key, index_date, (day - index_date)::INT AS day_offset,
  expd_amt
FROM records JOIN cohort USING (patient_master_key)
WHERE abs(day - index_date) <= 365
