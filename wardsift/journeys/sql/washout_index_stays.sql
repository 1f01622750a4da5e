WITH RECURSIVE s AS (
  SELECT DISTINCT *
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND admission_date <= separation_date
),
numbered AS (
  SELECT patient_master_key, dad_id, admission_date, separation_date,
    row_number() OVER (PARTITION BY patient_master_key ORDER BY admission_date, dad_id) AS n
  FROM s
),
walk(patient_master_key, n, chosen) AS (
  SELECT patient_master_key, n, {'id': dad_id, 'ended': separation_date, 'number': 1}
  FROM numbered
  WHERE n = 1
  UNION ALL
  SELECT w.patient_master_key, x.n, CASE
    WHEN admission_date - chosen.ended > 30
    THEN {'id': dad_id, 'ended': separation_date, 'number': chosen.number + 1}
    ELSE chosen
  END
  FROM walk w JOIN numbered x ON x.patient_master_key = w.patient_master_key AND x.n = w.n + 1
)
SELECT chosen.id AS dad_id, patient_master_key, chosen.number AS index_no,
  count(*) - 1 AS absorbed_stays
FROM walk
GROUP BY ALL
