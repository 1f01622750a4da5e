WITH winners AS (
  SELECT * FROM claim_revisions
  WHERE change_type IN ('I', 'U', 'D')
  QUALIFY row_number() OVER (PARTITION BY msp_id ORDER BY revised_at DESC, revision_id DESC) = 1
),
merged AS (
  SELECT DISTINCT patient_master_key, * EXCLUDE (patient_master_key, load_date, claim_note)
  FROM claims
  WHERE msp_id NOT IN (SELECT msp_id FROM winners)
  UNION ALL BY NAME
  SELECT * EXCLUDE (revised_at, change_type) FROM winners WHERE change_type <> 'D'
)
SELECT * FROM merged
