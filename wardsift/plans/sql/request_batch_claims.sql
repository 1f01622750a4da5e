WITH requests AS (
  SELECT
    *,
    try_cast(regexp_extract(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS first_day,
    try_cast(regexp_extract(end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS last_day,
    try_cast(rtrim(split_part(age_filter, ',', 1), '+') AS DOUBLE) AS min_age,
    coalesce(try_cast(split_part(age_filter, ',', 2) AS DOUBLE), 'infinity') AS max_age,
    coalesce(year(first_day) > 0 AND year(last_day) > 0, false)
      AND coalesce(age_filter SIMILAR TO '[0-9]+([.][0-9]+)?([+]|,[0-9]+([.][0-9]+)?)', true)
      AND coalesce(len(diag_codes) = list_count(diag_codes), true) AS accepted
  FROM study_requests
  WHERE dataset = 'claims'
),
served AS (
  SELECT request_id, msp_id, patient_master_key, expd_amt
  FROM requests JOIN claims ON serv_dt BETWEEN first_day AND last_day
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND (age_filter IS NULL OR year(serv_dt) - clnt_birth_year BETWEEN min_age AND max_age)
    AND (coalesce(len(diag_codes), 0) = 0
      OR list_has_any([diag_cd, diag_cd_2, diag_cd_3], diag_codes))
)
SELECT request_id, accepted,
  CASE WHEN accepted THEN count(msp_id) END AS row_count,
  CASE WHEN accepted THEN count(DISTINCT patient_master_key) END AS patient_count,
  CASE WHEN accepted THEN coalesce(sum(expd_amt), 0)::DECIMAL(22, 2) END AS expd_total
FROM requests LEFT JOIN served USING (request_id)
GROUP BY request_id, accepted
