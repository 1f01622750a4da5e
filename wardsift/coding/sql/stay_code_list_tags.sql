WITH s AS (
  SELECT DISTINCT *
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
),
slots AS (
  SELECT dad_id, 'icd10' AS code_system, unnest(range(1, 26))::INT AS slot_no,
    unnest([*COLUMNS('^diag_code_')]) AS code, patient_master_key, admission_date
  FROM s
  UNION ALL
  SELECT dad_id, 'cci', unnest(range(1, 21))::INT,
    unnest([*COLUMNS('^interv_code_')]), patient_master_key, admission_date
  FROM s
),
matches AS MATERIALIZED (
  SELECT list_name, code_system, stored.code
  FROM (SELECT DISTINCT code_system, code FROM slots) stored JOIN code_lists l USING (code_system)
  WHERE stored.code
    LIKE translate(l.code, CASE l.code_system WHEN 'cci' THEN '.-' ELSE '.' END, '') || '%'
)
SELECT dad_id, list_name,
  min(slot_no) FILTER (code_system = 'icd10') AS first_diag_slot,
  min(slot_no) FILTER (code_system = 'cci') AS first_interv_slot,
  count(DISTINCT (code_system, slot_no))::INT AS hit_slots
FROM slots JOIN matches USING (code_system, code)
GROUP BY ALL
