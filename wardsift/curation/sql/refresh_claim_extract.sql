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
),
old AS (
  SELECT DISTINCT patient_master_key, * EXCLUDE (patient_master_key, load_date, claim_note)
  FROM claims
  WHERE year(serv_dt) BETWEEN 2019 AND 2022
    AND patient_master_key BETWEEN 1 AND 1999999999
    AND list_has_any([diag_cd, diag_cd_2, diag_cd_3], ['493', '496'])
),
new AS (
  SELECT * EXCLUDE (revision_id)
  FROM merged
  WHERE year(serv_dt) BETWEEN 2019 AND 2022
    AND patient_master_key BETWEEN 1 AND 1999999999
    AND list_has_any([diag_cd, diag_cd_2, diag_cd_3], ['493', '496'])
)
SELECT msp_id,
  CASE WHEN o.msp_id IS NULL THEN 'added' WHEN n.msp_id IS NULL THEN 'removed' ELSE 'changed' END
    AS change_kind,
  o.expd_amt AS old_expd_amt, n.expd_amt AS new_expd_amt
FROM old o FULL JOIN new n USING (msp_id)
WHERE o IS DISTINCT FROM n
