SELECT msp_id, patient_master_key, clnt_birth_year, serv_dt
FROM claims
WHERE year(serv_dt) = 2021
  AND patient_master_key BETWEEN 1 AND 1999999999
