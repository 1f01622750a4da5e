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
)
SELECT * FROM slots WHERE code IS NOT NULL
