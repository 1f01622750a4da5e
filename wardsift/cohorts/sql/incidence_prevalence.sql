WITH records AS (
  SELECT patient_master_key, admission_date AS day,
    list_bool_or([c LIKE 'J45%' FOR c IN [*COLUMNS('^diag_code_')]]) AS asthma
  FROM stays
  UNION ALL
  SELECT patient_master_key, serv_dt, list_has_any([diag_cd, diag_cd_2, diag_cd_3], ['493'])
  FROM claims
),
patients AS (
  SELECT min(day) AS first_seen, min(day) FILTER (asthma) AS onset,
    list(DISTINCT year(day)) AS years
  FROM records
  WHERE patient_master_key BETWEEN 1 AND 1999999999
  GROUP BY patient_master_key
)
SELECT study_year, count(first_seen) AS active_patients,
  count(*) FILTER (year(onset) <= study_year) AS prevalent_patients,
  count(*) FILTER (year(onset) = study_year AND onset - first_seen >= 365) AS incident_patients,
  1000 * prevalent_patients / nullif(active_patients, 0) AS prevalence_per_1000,
  1000 * incident_patients / nullif(active_patients, 0) AS incidence_per_1000
FROM unnest([2020, 2021, 2022]) reported(study_year)
LEFT JOIN patients ON list_contains(years, study_year)
GROUP BY study_year
