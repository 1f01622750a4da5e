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
),
histories AS (
  SELECT *, count(*) OVER (PARTITION BY code_system, code) AS code_patients
  FROM (SELECT DISTINCT patient_master_key, code_system, code FROM used)
),
members AS (
  SELECT *, count(*) OVER (PARTITION BY list_name) AS list_patients
  FROM (SELECT DISTINCT patient_master_key, list_name FROM hits)
),
shared AS (
  SELECT list_name, code_system, code, count(*) AS shared_patients, code_patients, list_patients
  FROM histories JOIN members USING (patient_master_key)
  ANTI JOIN hits USING (list_name, code_system, code)
  WHERE code SIMILAR TO '[A-Z0-9]+'
  GROUP BY ALL
  HAVING count(*) >= 5
),
scored AS (
  SELECT *, (n * shared_patients - code_patients * list_patients) / nullif(
    sqrt((code_patients * (n - code_patients)) * (list_patients * (n - list_patients))), 0
  ) AS similarity
  FROM (SELECT *, (SELECT count(DISTINCT patient_master_key) FROM used)::DOUBLE AS n FROM shared)
)
SELECT list_name, code_system,
  (row_number() OVER (PARTITION BY list_name, code_system ORDER BY similarity DESC, code))::INT
    AS suggestion_no,
  code, similarity, shared_patients, code_patients, list_patients
FROM scored
WHERE similarity > 0
QUALIFY suggestion_no <= 5
