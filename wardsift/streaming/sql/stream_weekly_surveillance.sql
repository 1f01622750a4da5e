WITH c AS (
  SELECT DISTINCT *
  FROM claims
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND serv_dt IS NOT NULL
)
SELECT date_trunc('week', serv_dt)::DATE AS week_start,
  CASE
    WHEN clnt_birth_year IS NULL THEN 'unknown'
    WHEN year(serv_dt) - clnt_birth_year < 18 THEN 'under 18'
    WHEN year(serv_dt) - clnt_birth_year < 65 THEN '18-64'
    ELSE '65+'
  END AS age_group,
  count(*) AS claim_count,
  count(*) FILTER (list_has_any([diag_cd, diag_cd_2, diag_cd_3], ['491', '493', '496']))
    AS airway_count,
  airway_count / claim_count AS airway_share
FROM c
GROUP BY week_start, age_group
