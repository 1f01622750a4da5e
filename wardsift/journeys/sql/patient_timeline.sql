WITH records AS (
  SELECT 'stays' AS dataset, dad_id AS record_id, patient_master_key, admission_date AS event_date,
    dad_id
  FROM stays
  UNION
  SELECT 'claims', msp_id, patient_master_key, serv_dt, NULL FROM claims
)
SELECT dataset, record_id, patient_master_key, event_date, row_number() OVER history AS event_no,
  (event_date - lag(event_date) OVER history)::INT AS days_since_previous,
  lag(dad_id IGNORE NULLS) OVER history AS last_dad_id
FROM records
WHERE event_date IS NOT NULL AND patient_master_key BETWEEN 1 AND 1999999999
WINDOW history AS (PARTITION BY patient_master_key ORDER BY event_date, dataset DESC, record_id)
