SELECT patient_master_key, * EXCLUDE (patient_master_key, load_date, coder_note)
FROM stays
WHERE admission_date >= '2020-12-01' AND separation_date <= '2020-12-15'
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND age_year BETWEEN 18 AND 40
