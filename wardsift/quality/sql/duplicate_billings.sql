WITH c AS (
  SELECT DISTINCT *
  FROM claims
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND expd_amt > 0
    AND serv_dt IS NOT NULL AND paye_num IS NOT NULL AND fitm IS NOT NULL
)
SELECT msp_id, min(msp_id) OVER service AS original_msp_id, expd_amt,
  count(*) OVER service AS billing_count
FROM c
WINDOW service AS (PARTITION BY patient_master_key, serv_dt, paye_num, fitm)
QUALIFY msp_id <> original_msp_id
