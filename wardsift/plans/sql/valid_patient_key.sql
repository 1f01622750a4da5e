SELECT 'stays' AS dataset, dad_id AS record_id, patient_master_key, admission_date AS event_date
FROM stays
WHERE patient_master_key BETWEEN 1 AND 1999999999
UNION ALL
SELECT 'claims', msp_id, patient_master_key, serv_dt
FROM claims
WHERE patient_master_key BETWEEN 1 AND 1999999999
