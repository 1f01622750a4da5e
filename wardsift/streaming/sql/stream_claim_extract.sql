SELECT DISTINCT list_name, msp_id, patient_master_key, serv_dt, expd_amt
FROM (SELECT *, unnest([diag_cd, diag_cd_2, diag_cd_3]) AS code FROM claims)
JOIN code_lists USING (code)
WHERE code_system = 'icd9'
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND serv_dt IS NOT NULL
