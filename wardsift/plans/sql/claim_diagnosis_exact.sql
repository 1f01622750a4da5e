SELECT msp_id, patient_master_key, clnt_birth_year, serv_dt, diag_cd, diag_cd_2, diag_cd_3
FROM claims
WHERE year(serv_dt) BETWEEN 2019 AND 2022
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND list_has_any([diag_cd, diag_cd_2, diag_cd_3], ['493', '496'])
