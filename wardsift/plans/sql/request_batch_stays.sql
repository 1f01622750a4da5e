WITH requests AS (
  SELECT
    *,
    try_cast(regexp_extract(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS first_day,
    try_cast(regexp_extract(end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS last_day,
    try_cast(rtrim(split_part(age_filter, ',', 1), '+') AS DOUBLE) AS min_age,
    coalesce(try_cast(split_part(age_filter, ',', 2) AS DOUBLE), 'infinity') AS max_age,
    coalesce(year(first_day) > 0 AND year(last_day) > 0, false)
      AND coalesce(age_filter SIMILAR TO '[0-9]+([.][0-9]+)?([+]|,[0-9]+([.][0-9]+)?)', true)
      AND coalesce(len(list_concat(icd_codes, cci_codes))
        = list_count(list_concat(icd_codes, cci_codes)), true) AS accepted
  FROM study_requests
  WHERE dataset = 'stays'
),
s AS (
  SELECT *, [*COLUMNS('^diag_code_')] AS diagnoses, [*COLUMNS('^interv_code_')] AS interventions
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
)
SELECT request_id, dad_id, patient_master_key
FROM requests JOIN s ON admission_date >= first_day AND separation_date <= last_day
WHERE accepted
  AND (age_filter IS NULL OR age_year BETWEEN min_age AND max_age)
  AND (coalesce(len(list_concat(icd_codes, cci_codes)), 0) = 0
    OR list_bool_or(flatten(
      [[c LIKE translate(p, '.', '') || '%' FOR c IN diagnoses] FOR p IN icd_codes]))
    OR list_bool_or(flatten(
      [[c LIKE translate(p, '.-', '') || '%' FOR c IN interventions] FOR p IN cci_codes])))
