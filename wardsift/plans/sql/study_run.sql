SELECT 'stays' AS dataset, dad_id AS record_id, patient_master_key,
  admission_date AS event_date, age_year AS age
FROM stays
WHERE admission_date >= '2020-12-01' AND separation_date <= '2020-12-15'
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND age_year BETWEEN 18 AND 40
UNION ALL
SELECT 'claims', msp_id, patient_master_key, serv_dt, (year(serv_dt) - clnt_birth_year)::INT
FROM claims
WHERE serv_dt BETWEEN '2020-12-01' AND '2020-12-15'
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND year(serv_dt) - clnt_birth_year BETWEEN 18 AND 40
