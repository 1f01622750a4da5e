WITH s AS (
  SELECT DISTINCT *
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND separation_date <= '2022-12-17'
    AND list_bool_or([c LIKE 'J44%' OR c LIKE 'I50%' FOR c IN [*COLUMNS('^diag_code_')]])
)
SELECT dad_id, patient_master_key, hospital, separation_date + 14 AS due_date
FROM s
WHERE NOT EXISTS (
  FROM claims c
  WHERE c.patient_master_key = s.patient_master_key AND serv_dt - separation_date BETWEEN 1 AND 14)
