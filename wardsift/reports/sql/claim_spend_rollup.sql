WITH c AS (
  SELECT DISTINCT *, year(serv_dt)::INT AS service_year
  FROM claims
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND serv_dt IS NOT NULL
)
SELECT (3 - grouping(service_year) - grouping(clm_spec) - grouping(fitm))::INT AS detail_level,
  service_year, clm_spec, fitm, count(*) AS claim_count,
  count(DISTINCT patient_master_key) AS patient_count,
  coalesce(sum(paid_serv), 0)::BIGINT AS paid_services,
  coalesce(sum(expd_amt), 0)::DECIMAL(22, 2) AS expd_total
FROM c
GROUP BY ROLLUP (service_year, clm_spec, fitm)
HAVING count(*) > 0
