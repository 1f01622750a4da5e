WITH archived AS (
  FROM (
    SELECT 'stays' AS product, patient_master_key, admission_date AS day
    FROM stays
    WHERE admission_date >= '2019-01-01' AND separation_date <= '2022-12-31'
      AND list_bool_or([left(c, 3) IN ('I21', 'I50') FOR c IN [*COLUMNS('^diag_code_')]])
    UNION ALL
    SELECT 'claims', patient_master_key, serv_dt
    FROM claims
    WHERE year(serv_dt) BETWEEN 2019 AND 2022
      AND list_has_any([diag_cd, diag_cd_2, diag_cd_3], ['410', '428'])
  )
  WHERE patient_master_key BETWEEN 1 AND 1999999999
)
SELECT product, date_trunc('month', day)::DATE AS record_month, count(*) AS row_count,
  count(DISTINCT patient_master_key) AS patient_count
FROM (FROM archived UNION ALL SELECT 'cohort', patient_master_key, min(day) FROM archived GROUP BY 2)
GROUP BY ALL
