WITH days AS (
  SELECT DISTINCT patient_master_key, serv_dt
  FROM claims
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND list_has_any([diag_cd, diag_cd_2, diag_cd_3], ['493'])
)
SELECT patient_master_key, later.serv_dt AS index_date, earlier.serv_dt AS prior_date
FROM days later JOIN days earlier USING (patient_master_key)
WHERE later.serv_dt - earlier.serv_dt BETWEEN 1 AND 365
QUALIFY row_number() OVER (PARTITION BY patient_master_key ORDER BY index_date, prior_date DESC) = 1
