SELECT msp_id, patient_master_key, clnt_birth_year, serv_dt
FROM claims
WHERE year(serv_dt) BETWEEN 2019 AND 2022
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND year(serv_dt) - clnt_birth_year BETWEEN 18 AND 40
