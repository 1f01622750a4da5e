SELECT dad_id, patient_master_key, age_year, admission_date, separation_date, hospital
FROM stays
WHERE admission_date >= '2021-01-01' AND separation_date <= '2021-12-31'
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND list_bool_or([c SIMILAR TO '(?s)(1WZ|1WY19|1LZ19HHU7).*'
    FOR c IN [*COLUMNS('^interv_code_')]])
