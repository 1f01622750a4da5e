WITH coded AS (
  SELECT *, list_bool_or([c LIKE 'J44%' OR c LIKE 'J45%' FOR c IN [*COLUMNS('^diag_code_')]]) AS dx,
    list_bool_or([c LIKE '1WZ19%' FOR c IN [*COLUMNS('^interv_code_')]]) AS treated
  FROM stays
),
reached AS (
  SELECT patient_master_key, CASE
    WHEN (admission_date >= '2021-01-01' AND separation_date <= '2021-12-31') IS NOT TRUE THEN 0
    WHEN (patient_master_key BETWEEN 1 AND 1999999999) IS NOT TRUE THEN 1
    WHEN (age_year BETWEEN 18 AND 65) IS NOT TRUE THEN 2
    WHEN (dx OR treated) IS NOT TRUE THEN 3
    ELSE 4
  END AS last_step
  FROM coded
),
steps(step_no, step_name) AS (
  VALUES (0, 'all'), (1, 'window'), (2, 'valid_key'), (3, 'age'), (4, 'codes')
)
SELECT step_no, step_name, count(last_step) AS row_count,
  count(DISTINCT patient_master_key) AS patient_count,
  coalesce(lag(row_count) OVER (ORDER BY step_no) - row_count, 0) AS rows_removed
FROM steps LEFT JOIN reached ON last_step >= step_no
GROUP BY step_no, step_name
