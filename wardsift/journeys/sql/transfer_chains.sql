WITH RECURSIVE s AS (
  SELECT DISTINCT *
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
),
links AS (
  SELECT a.dad_id AS a, b.dad_id AS b
  FROM s a JOIN s b USING (patient_master_key)
  WHERE a.hosp_to = b.hospital AND b.hosp_from = a.hospital
    AND b.admission_date - a.separation_date IN (0, 1)
),
reach(node, reached) AS (
  SELECT dad_id, dad_id FROM s
  UNION
  SELECT node, b FROM reach JOIN (FROM links UNION SELECT b, a FROM links) ON a = reached
)
SELECT dad_id, chain_id, count(*) OVER journey AS chain_stays,
  min(admission_date) OVER journey AS chain_start, max(separation_date) OVER journey AS chain_end
FROM s JOIN (SELECT node AS dad_id, min(reached) AS chain_id FROM reach GROUP BY ALL) USING (dad_id)
WINDOW journey AS (PARTITION BY chain_id)
