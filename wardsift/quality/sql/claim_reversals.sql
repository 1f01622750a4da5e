WITH nested AS (
  SELECT *, abs(expd_amt) AS amount, (expd_amt < 0)::INT + sum(sign(expd_amt)) OVER (
    PARTITION BY patient_master_key, serv_dt, paye_num, fitm, abs(expd_amt) ORDER BY msp_id
  ) AS depth
  FROM (SELECT DISTINCT * FROM claims WHERE patient_master_key BETWEEN 1 AND 1999999999)
)
SELECT msp_id, lag(msp_id) OVER (
    PARTITION BY patient_master_key, serv_dt, paye_num, fitm, amount, depth ORDER BY msp_id
  ) AS reversed_msp_id, patient_master_key, amount
FROM nested
QUALIFY expd_amt < 0
