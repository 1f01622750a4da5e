SELECT translate(typed, '.-', '') AS stored_code, count(*) AS use_count,
  count(DISTINCT submission_id) AS submission_count, count(DISTINCT typed) AS spelling_count
FROM (
  SELECT submission_id, unnest(interv_codes) AS typed
  FROM (SELECT DISTINCT * FROM stay_submissions)
)
WHERE typed IS NOT NULL
GROUP BY ALL
