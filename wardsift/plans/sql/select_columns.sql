SELECT expd_amt, msp_id, fitm, paye_num
FROM claims
WHERE year(serv_dt) = 2021
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND year(serv_dt) - clnt_birth_year BETWEEN 18 AND 40
