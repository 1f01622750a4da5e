WITH RECURSIVE seen AS (
  SELECT patient_master_key, paye_num, count(DISTINCT msp_id) AS n
  FROM claims
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND clm_tp = 'visit' AND paye_num IS NOT NULL
  GROUP BY ALL
),
ties AS (
  SELECT paye_num,
    first(paye_num) OVER (PARTITION BY patient_master_key ORDER BY n DESC, paye_num) AS main_payee
  FROM seen
),
links AS (
  SELECT least(paye_num, main_payee) AS a, greatest(paye_num, main_payee) AS b
  FROM ties
  GROUP BY a, b
  HAVING count(*) >= 3
),
reach(node, reached) AS (
  SELECT paye_num, paye_num FROM seen
  UNION
  SELECT node, b FROM reach JOIN (FROM links UNION SELECT b, a FROM links) ON a = reached
)
SELECT node AS paye_num, min(reached) AS network_id,
  count(*) OVER (PARTITION BY min(reached)) AS network_size
FROM reach
GROUP BY node
