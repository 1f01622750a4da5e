WITH missed AS (
  SELECT 'stays' AS dataset, dad_id AS record_id, unnest(range(1, 26))::INT AS slot,
    unnest([*COLUMNS('^diag_code_')]) AS code, ['J44', 'J45'] AS listed
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND dad_id NOT IN (
      SELECT dad_id FROM stays
      WHERE list_bool_or([c LIKE 'J44%' OR c LIKE 'J45%' FOR c IN [*COLUMNS('^diag_code_')]]))
  UNION ALL
  SELECT 'claims', msp_id, unnest([1, 2, 3]), unnest([diag_cd, diag_cd_2, diag_cd_3]),
    ['493', '496']
  FROM claims
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND NOT list_has_any([diag_cd, diag_cd_2, diag_cd_3], ['493', '496'])
)
SELECT dataset, record_id, min(slot) AS slot_no, arg_min(code, slot) AS stored_code
FROM missed
WHERE list_contains(listed, left(upper(regexp_replace(code, '[^A-Za-z0-9]', '', 'g')), 3))
GROUP BY ALL
