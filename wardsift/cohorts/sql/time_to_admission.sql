WITH entries AS (
  SELECT patient_master_key, min(serv_dt) AS entered
  FROM claims
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND serv_dt < '2022-12-31'
    AND list_has_any([diag_cd, diag_cd_2, diag_cd_3], ['496'])
  GROUP BY ALL
),
admissions AS (
  SELECT patient_master_key, admission_date
  FROM stays
  WHERE admission_date <= '2022-12-31'
    AND list_bool_or([c LIKE 'J44%' FOR c IN [*COLUMNS('^diag_code_')]])
),
times AS (
  SELECT min(admission_date) AS admitted, coalesce(admitted, '2022-12-31') - entered AS days
  FROM entries e
  LEFT JOIN admissions a ON a.patient_master_key = e.patient_master_key AND admission_date > entered
  GROUP BY e.patient_master_key, entered
),
steps AS (
  SELECT days::INT AS followup_days,
    (SELECT count(*) FROM times others WHERE others.days >= times.days) AS at_risk,
    count(admitted) AS event_count, count(*) - count(admitted) AS censored_count
  FROM times
  GROUP BY days
)
SELECT *, product(1 - event_count / at_risk) OVER (ORDER BY followup_days) AS survival
FROM steps
