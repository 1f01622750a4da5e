WITH dated AS (
  SELECT DISTINCT *,
    CASE WHEN trim(admission_text, ' ') NOT LIKE '0000%' THEN try_cast(regexp_extract(
      trim(admission_text, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]|$)', 1) AS DATE)
    END AS admission_date,
    CASE WHEN trim(separation_text, ' ') NOT LIKE '0000%' THEN try_cast(regexp_extract(
      trim(separation_text, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]|$)', 1) AS DATE)
    END AS separation_date
  FROM stay_submissions
)
SELECT submission_id, admission_date, separation_date,
  (list_count([admission_text, separation_text])
    - list_count([admission_date, separation_date]))::INT AS unreadable_count
FROM dated
