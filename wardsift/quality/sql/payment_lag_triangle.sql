WITH c AS (
  SELECT DISTINCT *
  FROM claims
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND first_paid_date >= serv_dt
),
cells AS (
  SELECT date_trunc('month', serv_dt)::DATE AS service_month,
    date_diff('month', serv_dt, first_paid_date)::INT AS lag_months, count(*) AS claim_count,
    coalesce(sum(expd_amt), 0)::DECIMAL(22, 2) AS expd_total
  FROM c
  GROUP BY ALL
)
SELECT *, sum(claim_count) OVER (PARTITION BY service_month ORDER BY lag_months)
  / sum(claim_count) OVER (PARTITION BY service_month) AS cumulative_share
FROM cells
