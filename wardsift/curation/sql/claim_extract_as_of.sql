WITH winners AS (
  SELECT * FROM claim_revisions
  WHERE change_type IN ('I', 'U', 'D') AND revised_at < '2022-01-01'
  QUALIFY row_number() OVER (PARTITION BY msp_id ORDER BY revised_at DESC, revision_id DESC) = 1
),
merged AS (
  SELECT DISTINCT patient_master_key, * EXCLUDE (patient_master_key, load_date, claim_note)
  FROM claims
  WHERE msp_id NOT IN (SELECT msp_id FROM winners) AND load_date <= '2021-12-31'
  UNION ALL BY NAME
  SELECT * EXCLUDE (revised_at, change_type) FROM winners WHERE change_type <> 'D'
)
SELECT msp_id, patient_master_key, serv_dt, expd_amt, revision_id
FROM merged
WHERE year(serv_dt) = 2021
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND list_has_any([diag_cd, diag_cd_2, diag_cd_3], ['493', '496'])
