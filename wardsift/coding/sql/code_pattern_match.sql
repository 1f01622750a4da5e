SELECT DISTINCT dad_id, code_pattern, diag_code_2
FROM stays
JOIN unnest(['J44', 'J_5', 'I%81', '_J4', 'J44.', '']) patterns(code_pattern)
  ON diag_code_2 LIKE code_pattern || '%'
