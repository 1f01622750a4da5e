SELECT dad_id, patient_master_key, age_year, admission_date, separation_date
FROM stays
WHERE admission_date >= '2021-01-01' AND separation_date <= '2021-12-31'
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND age_year >= 65
  AND list_bool_or([c LIKE 'I21%' OR c LIKE 'I50%' FOR c IN [*COLUMNS('^diag_code_')]])
