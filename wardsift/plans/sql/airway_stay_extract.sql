SELECT patient_master_key,
  * EXCLUDE (patient_master_key, load_date, coder_note, diagnoses, interventions)
FROM (
  SELECT *, [*COLUMNS('^diag_code_')] AS diagnoses, [*COLUMNS('^interv_code_')] AS interventions
  FROM stays
)
WHERE admission_date >= '2019-01-01' AND separation_date <= '2022-12-31'
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND age_year BETWEEN 18 AND 65
  AND (list_bool_or([c LIKE 'J44%' OR c LIKE 'J45%' FOR c IN diagnoses])
    OR list_bool_or([c LIKE '1WZ19%' OR c LIKE '1LZ19HHU7%' FOR c IN interventions]))
