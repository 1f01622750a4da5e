SELECT 'stays' AS dataset, (row_number() OVER (ORDER BY dad_id))::INT AS row_no,
  dad_id AS record_id, patient_master_key, admission_date AS event_date, diag_code_1 AS first_code
FROM stays
WHERE admission_date >= '2020-12-01' AND separation_date <= '2020-12-15'
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND age_year BETWEEN 18 AND 40
QUALIFY row_no <= 6
UNION ALL
SELECT 'claims', (row_number() OVER (ORDER BY msp_id))::INT AS row_no,
  msp_id, patient_master_key, serv_dt, diag_cd
FROM claims
WHERE serv_dt BETWEEN '2020-12-01' AND '2020-12-15'
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND year(serv_dt) - clnt_birth_year BETWEEN 18 AND 40
QUALIFY row_no <= 6
