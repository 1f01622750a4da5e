WITH c AS (
  SELECT DISTINCT *
  FROM claims
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND serv_dt IS NOT NULL
),
spending AS (
  SELECT year(serv_dt)::INT AS service_year, patient_master_key,
    coalesce(sum(expd_amt), 0)::DECIMAL(22, 2) AS expd_total
  FROM c
  GROUP BY ALL
),
top AS (
  SELECT *, rank() OVER (PARTITION BY service_year ORDER BY expd_total DESC) AS spend_rank,
    expd_total::DOUBLE / nullif(sum(expd_total) OVER (PARTITION BY service_year), 0) AS spend_share
  FROM spending
  QUALIFY spend_rank <= ceil(count(*) OVER (PARTITION BY service_year) / 20)
)
SELECT *, EXISTS (
  FROM top earlier
  WHERE earlier.patient_master_key = top.patient_master_key
    AND earlier.service_year = top.service_year - 1
) AS also_previous_year
FROM top
