WITH first_stays AS (
  SELECT patient_master_key, dad_id, admission_date AS index_date, age_year
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND admission_date IS NOT NULL
    AND list_bool_or([c LIKE 'J44%' FOR c IN [*COLUMNS('^diag_code_')]])
  QUALIFY row_number() OVER (PARTITION BY patient_master_key ORDER BY admission_date, dad_id) = 1
),
asthma AS (
  SELECT patient_master_key, admission_date AS day
  FROM stays
  WHERE list_bool_or([c LIKE 'J45%' FOR c IN [*COLUMNS('^diag_code_')]])
  UNION ALL
  SELECT patient_master_key, serv_dt
  FROM claims
  WHERE list_has_any([diag_cd, diag_cd_2, diag_cd_3], ['493'])
)
SELECT * FROM first_stays f
WHERE age_year >= 18
  AND EXISTS (
    FROM claims c
    WHERE c.patient_master_key = f.patient_master_key AND index_date - serv_dt BETWEEN 1 AND 365)
  AND NOT EXISTS (
    FROM asthma a WHERE a.patient_master_key = f.patient_master_key AND day <= index_date)
