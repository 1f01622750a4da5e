SELECT msp_id, patient_master_key, serv_dt, try_cast(year(serv_dt) - clnt_birth_year AS INT) AS age
FROM claims
WHERE year(serv_dt) BETWEEN 2019 AND 2022
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND year(serv_dt) - clnt_birth_year >= 65
  AND list_has_any([diag_cd, diag_cd_2, diag_cd_3], ['410', '428'])
