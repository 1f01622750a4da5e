SELECT patient_master_key, * EXCLUDE (patient_master_key, load_date, claim_note)
FROM claims
WHERE serv_dt BETWEEN '2020-12-01' AND '2020-12-15'
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND year(serv_dt) - clnt_birth_year BETWEEN 18 AND 65
  AND list_has_any([diag_cd, diag_cd_2, diag_cd_3], ['493', '496'])
