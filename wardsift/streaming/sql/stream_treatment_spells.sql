WITH c AS (
  SELECT DISTINCT *
  FROM claims
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND serv_dt IS NOT NULL
),
starts AS (
  SELECT patient_master_key, serv_dt AS spell_start
  FROM c
  QUALIFY coalesce(
    serv_dt - lag(serv_dt) OVER (PARTITION BY patient_master_key ORDER BY serv_dt) > 30, true)
)
SELECT c.patient_master_key, spell_start, max(serv_dt) AS spell_end, count(*) AS claim_count,
  coalesce(sum(expd_amt), 0)::DECIMAL(22, 2) AS expd_total
FROM c ASOF JOIN starts
  ON c.patient_master_key = starts.patient_master_key AND serv_dt >= spell_start
GROUP BY ALL
