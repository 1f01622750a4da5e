WITH c AS (
  SELECT DISTINCT * FROM claims
  WHERE patient_master_key BETWEEN 1 AND 1999999999 AND serv_dt IS NOT NULL
),
s AS (
  SELECT DISTINCT * FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999 AND admission_date <= separation_date
),
nights AS (
  SELECT DISTINCT patient_master_key, unnest(range(
    greatest(admission_date, DATE '2019-01-01'), least(separation_date, DATE '2023-01-01'),
    INTERVAL 1 DAY
  )) AS night
  FROM s
),
panel AS (
  SELECT patient_master_key AS patient, unnest(generate_series(
    date_trunc('month', greatest(min(day), DATE '2019-01-01')), least(max(day), DATE '2022-12-31'),
    INTERVAL 1 MONTH
  ))::DATE AS panel_month
  FROM (
    SELECT patient_master_key, serv_dt AS day FROM c
    UNION ALL SELECT patient_master_key, unnest([admission_date, separation_date]) FROM s
  )
  GROUP BY patient_master_key
)
SELECT patient AS patient_master_key, panel_month, claim_count, expd_total, admissions,
  hospital_nights
FROM panel,
  LATERAL (
    SELECT count(*) AS claim_count, coalesce(sum(expd_amt), 0)::DECIMAL(22, 2) AS expd_total FROM c
    WHERE patient_master_key = patient AND date_trunc('month', serv_dt) = panel_month
  ),
  LATERAL (
    SELECT count(*) AS admissions FROM s
    WHERE patient_master_key = patient AND date_trunc('month', admission_date) = panel_month
  ),
  LATERAL (
    SELECT count(*)::INT AS hospital_nights FROM nights
    WHERE patient_master_key = patient AND date_trunc('month', night) = panel_month
  )
