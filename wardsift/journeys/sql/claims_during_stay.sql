WITH s AS (
  SELECT DISTINCT *
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND admission_date <= separation_date
),
c AS (
  SELECT DISTINCT *
  FROM claims
  WHERE patient_master_key BETWEEN 1 AND 1999999999
)
SELECT dad_id, s.patient_master_key, count(msp_id) AS claim_count,
  count(DISTINCT serv_dt) AS service_days, coalesce(sum(expd_amt), 0)::DECIMAL(22, 2) AS expd_total
FROM s LEFT JOIN c
  ON c.patient_master_key = s.patient_master_key
  AND serv_dt BETWEEN admission_date AND separation_date
GROUP BY ALL
