WITH lines AS (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no,
    trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
  FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
repeats AS (
  SELECT doc_id, line_no,
    row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1 AS is_repeat
  FROM lines
  WHERE content <> ''
),
judged AS (
  SELECT *, coalesce(
    last_value(is_repeat IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY line_no)
    AND last_value(is_repeat IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY line_no DESC), false
  ) AS is_deleted
  FROM lines LEFT JOIN repeats USING (doc_id, line_no)
)
SELECT doc_id, count(*) FILTER (is_repeat) AS n_removed_lines,
  CASE WHEN count(line) > 0 THEN
    coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_deleted), '')
  END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
