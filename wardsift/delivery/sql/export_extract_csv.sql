SELECT dad_id, patient_master_key, admission_date, age_year, grpr_riw, cmg_cmg_label,
  diag_code_1, diag_code_2, coder_note
FROM stays
WHERE admission_date >= '2021-01-01' AND separation_date <= '2021-12-31'
  AND patient_master_key BETWEEN 1 AND 1999999999
