WITH listed AS (
  SELECT replace(code, '.', '') || '%' AS pattern
  FROM code_lists
  WHERE list_name = 'broad_screen'
    AND code_system = 'icd10'
),
slots AS (
  SELECT dad_id, unnest([*COLUMNS('^diag_code_')]) AS code
  FROM stays
)
SELECT dad_id, patient_master_key, admission_date, separation_date, diag_code_1
FROM stays
WHERE admission_date >= '2019-01-01' AND separation_date <= '2022-12-31'
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND (NOT EXISTS (FROM listed)
    OR dad_id IN (SELECT dad_id FROM slots JOIN listed ON code LIKE pattern))
