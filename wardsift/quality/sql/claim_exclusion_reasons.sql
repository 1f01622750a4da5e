WITH tested AS (
  SELECT DISTINCT msp_id, list_filter([
    CASE WHEN year(serv_dt) = 2021 THEN NULL ELSE 'window' END,
    CASE WHEN patient_master_key BETWEEN 1 AND 1999999999 THEN NULL ELSE 'valid_key' END,
    CASE WHEN year(serv_dt) - clnt_birth_year BETWEEN 18 AND 65 THEN NULL ELSE 'age' END,
    CASE WHEN list_has_any([diag_cd, diag_cd_2, diag_cd_3], ['493', '496'])
      THEN NULL ELSE 'codes' END
  ], lambda name: name IS NOT NULL) AS failed
  FROM claims
)
SELECT msp_id, coalesce(failed[1], 'kept') AS outcome, len(failed)::INT AS failed_count
FROM tested
