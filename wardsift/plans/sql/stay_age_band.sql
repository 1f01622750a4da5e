SELECT dad_id, patient_master_key, age_year, admission_date, separation_date
FROM stays
WHERE admission_date >= '2019-01-01' AND separation_date <= '2022-12-31'
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND age_year BETWEEN 18 AND 40
