WITH codes AS (
  SELECT dad_id AS record_id, patient_master_key, 'icd10' AS code_system,
    unnest([*COLUMNS('^diag_code_')]) AS code
  FROM stays
  UNION ALL
  SELECT dad_id, patient_master_key, 'cci', unnest([*COLUMNS('^interv_code_')]) FROM stays
  UNION ALL
  SELECT msp_id, patient_master_key, 'icd9', unnest([diag_cd, diag_cd_2, diag_cd_3]) FROM claims
),
used AS (
  SELECT * FROM codes WHERE code IS NOT NULL AND patient_master_key BETWEEN 1 AND 1999999999
),
matches AS MATERIALIZED (
  SELECT l.entry_id, l.list_name, u.*
  FROM (SELECT DISTINCT code_system, code FROM used) u JOIN code_lists l USING (code_system)
  WHERE CASE code_system
    WHEN 'icd9' THEN u.code = l.code
    WHEN 'icd10' THEN u.code LIKE translate(l.code, '.', '') || '%'
    WHEN 'cci' THEN u.code LIKE translate(l.code, '.-', '') || '%'
  END
),
hits AS (
  SELECT * FROM used JOIN matches USING (code_system, code)
)
SELECT entry_id, l.list_name, l.code, count(DISTINCT record_id) AS record_count,
  count(DISTINCT patient_master_key) AS patient_count
FROM code_lists l LEFT JOIN hits USING (entry_id)
GROUP BY ALL
