WITH steps AS (
  SELECT DISTINCT patient_master_key, left(diag_code_1, 3) AS category, admission_date AS day
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND admission_date IS NOT NULL AND length(diag_code_1) >= 3
),
pairs AS (
  SELECT DISTINCT patient_master_key, [a.category, b.category] AS pathway, b.day
  FROM steps a JOIN steps b USING (patient_master_key)
  WHERE a.day < b.day
),
followed AS (
  SELECT patient_master_key, pathway FROM pairs
  UNION
  SELECT patient_master_key, list_append(pathway, category)
  FROM pairs JOIN steps USING (patient_master_key)
  WHERE pairs.day < steps.day
)
SELECT pathway, count(*) AS patient_count
FROM followed
GROUP BY pathway
HAVING count(*) >= 3 AND 500 * count(*) >= (SELECT count(DISTINCT patient_master_key) FROM steps)
