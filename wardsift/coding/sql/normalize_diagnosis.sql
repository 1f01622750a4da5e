SELECT *, replace(typed_code, '.', '') AS stored_code
FROM (
  SELECT DISTINCT submission_id, generate_subscripts(diag_codes, 1)::INT AS code_position,
    unnest(diag_codes) AS typed_code
  FROM stay_submissions
)
