WITH records AS (
  SELECT patient_master_key, dad_id, admission_date AS day
  FROM stays
  WHERE admission_date >= '2021-01-01' AND separation_date <= '2021-12-31'
    AND list_bool_or([c LIKE 'J44%' OR c LIKE 'J45%' FOR c IN [*COLUMNS('^diag_code_')]])
  UNION BY NAME
  SELECT patient_master_key, msp_id, serv_dt AS day
  FROM claims
  WHERE year(serv_dt) = 2021
    AND list_has_any([diag_cd, diag_cd_2, diag_cd_3], ['493', '496'])
)
SELECT patient_master_key, count(dad_id) AS stay_count, count(msp_id) AS claim_count,
  CASE WHEN claim_count = 0 THEN 'stays' WHEN stay_count = 0 THEN 'claims' ELSE 'both' END
    AS found_in,
  min(day) AS first_date
FROM records
WHERE patient_master_key BETWEEN 1 AND 1999999999
GROUP BY patient_master_key
