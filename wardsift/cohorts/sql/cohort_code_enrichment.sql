WITH cases AS (
  SELECT patient_master_key
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND list_bool_or([c LIKE 'J44%' FOR c IN [*COLUMNS('^diag_code_')]])
),
carried AS (
  SELECT DISTINCT patient_master_key, patient_master_key IN (FROM cases) AS is_case,
    unnest([diag_cd, diag_cd_2, diag_cd_3]) AS code
  FROM claims
  WHERE patient_master_key BETWEEN 1 AND 1999999999
),
population AS (
  SELECT DISTINCT patient_master_key, is_case
  FROM carried
),
cells AS (
  SELECT code, count(*) FILTER (is_case) AS a, count(*) FILTER (NOT is_case) AS b,
    (SELECT count(*) FROM population WHERE is_case) - a AS c,
    (SELECT count(*) FROM population WHERE NOT is_case) - b AS d
  FROM carried
  WHERE code IS NOT NULL
  GROUP BY code
)
SELECT code, a AS case_patients, b AS other_patients,
  ((a + 0.5::DOUBLE) * (d + 0.5)) / ((b + 0.5::DOUBLE) * (c + 0.5)) AS odds_ratio
FROM cells
