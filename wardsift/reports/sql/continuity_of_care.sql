WITH payees AS (
  SELECT patient_master_key, paye_num, count(DISTINCT serv_dt) AS n
  FROM claims
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND clm_tp = 'visit' AND serv_dt IS NOT NULL AND paye_num IS NOT NULL
  GROUP BY ALL
)
SELECT patient_master_key, sum(n)::BIGINT AS visit_count,
  first(paye_num ORDER BY n DESC, paye_num) AS usual_payee, max(n) / sum(n) AS usual_share,
  (sum(n * n) - sum(n)) / (sum(n) * (sum(n) - 1)) AS continuity_index
FROM payees
GROUP BY ALL
HAVING sum(n) >= 3
