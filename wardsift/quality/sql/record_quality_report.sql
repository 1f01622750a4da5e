WITH counted AS (
  SELECT 'stays' AS dataset, count(*) AS total_rows,
    count(*) - count(*) FILTER (patient_master_key BETWEEN 1 AND 1999999999) AS invalid_key,
    count(*) - count(DISTINCT dad_id) AS repeated_row,
    count(*) FILTER (admission_date IS NULL OR separation_date IS NULL) AS missing_date,
    count(*) - count(*) FILTER (age_year BETWEEN 0 AND 120) AS unusable_age,
    count(*) FILTER (separation_date < admission_date) AS inverted_dates,
    count(*) FILTER (list_bool_or([c NOT SIMILAR TO '[A-Z0-9]+' FOR c IN codes])) AS malformed_code
  FROM (SELECT *, [*COLUMNS('^(diag|interv)_code_')] AS codes FROM stays)
  UNION ALL BY NAME
  SELECT 'claims' AS dataset, count(*) AS total_rows,
    count(*) - count(*) FILTER (patient_master_key BETWEEN 1 AND 1999999999) AS invalid_key,
    count(*) - count(DISTINCT msp_id) AS repeated_row,
    count(*) FILTER (serv_dt IS NULL) AS missing_date,
    count(*) - count(*) FILTER (year(serv_dt) - clnt_birth_year BETWEEN 0 AND 120) AS unusable_age,
    count(*) FILTER (list_bool_or([c NOT SIMILAR TO '[A-Z0-9]+' FOR c IN codes])) AS malformed_code
  FROM (SELECT *, [diag_cd, diag_cd_2, diag_cd_3] AS codes FROM claims)
)
SELECT dataset, check_name, failed_rows, total_rows
FROM (UNPIVOT counted ON * EXCLUDE (dataset, total_rows) INTO NAME check_name VALUE failed_rows)
