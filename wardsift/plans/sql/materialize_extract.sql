SELECT date_trunc('month', serv_dt)::DATE AS service_month, count(*) AS row_count,
  count(DISTINCT patient_master_key) AS patient_count,
  coalesce(sum(expd_amt), 0)::DECIMAL(22, 2) AS expd_total
FROM claims
WHERE year(serv_dt) BETWEEN 2019 AND 2022
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND year(serv_dt) - clnt_birth_year BETWEEN 18 AND 65
GROUP BY ALL
