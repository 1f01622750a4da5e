WITH slots AS (
  SELECT dad_id, patient_master_key, unnest(range(1, 26)) AS slot_no,
    unnest([*COLUMNS('^diag_code_')]) AS code
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
)
SELECT prefix_length, left(code, prefix_length) AS code_prefix,
  count(DISTINCT dad_id) AS stay_count,
  count(DISTINCT dad_id) FILTER (slot_no = 1) AS main_stay_count,
  count(DISTINCT patient_master_key) AS patient_count
FROM slots JOIN unnest([1, 3, 4]) levels(prefix_length) ON length(code) >= prefix_length
GROUP BY ALL
