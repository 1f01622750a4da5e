WITH s AS (
  SELECT DISTINCT *
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND year(admission_date) = 2021
),
tagged AS (
  SELECT DISTINCT msp_id, patient_master_key, serv_dt, list_name
  FROM (SELECT *, unnest([diag_cd, diag_cd_2, diag_cd_3]) AS code FROM claims)
  LEFT JOIN (FROM code_lists WHERE code_system = 'icd9') USING (code)
)
SELECT dad_id, s.patient_master_key, count(DISTINCT msp_id) AS lookback_claims,
  list_sort(list_distinct(list(list_name))) AS conditions,
  count(DISTINCT list_name)::INT AS condition_count
FROM s LEFT JOIN tagged t
  ON t.patient_master_key = s.patient_master_key AND admission_date - serv_dt BETWEEN 1 AND 365
GROUP BY ALL
