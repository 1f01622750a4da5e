SELECT dad_id, patient_master_key, age_year, admission_date, separation_date
FROM (
  SELECT *, [*COLUMNS('^diag_code_')] AS diagnoses, [*COLUMNS('^interv_code_')] AS interventions
  FROM stays
)
WHERE admission_date >= '2021-01-01' AND separation_date <= '2021-12-31'
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND (list_bool_or([c LIKE 'J44%' OR c LIKE 'J45%' FOR c IN diagnoses])
    OR list_bool_or([c LIKE '1WZ19%' FOR c IN interventions]))
