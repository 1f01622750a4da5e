WITH dated AS (
  SELECT DISTINCT *,
    CASE WHEN trim(admission_text, ' ') NOT LIKE '0000%' THEN try_cast(regexp_extract(
      trim(admission_text, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]|$)', 1) AS DATE)
    END AS admission_date,
    CASE WHEN trim(separation_text, ' ') NOT LIKE '0000%' THEN try_cast(regexp_extract(
      trim(separation_text, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ]|$)', 1) AS DATE)
    END AS separation_date
  FROM stay_submissions
),
coded AS (
  SELECT *,
    [translate(c, '.', '') FOR c IN coalesce(diag_codes, []) IF translate(c, '.', '') <> ''] AS d,
    [translate(c, '.-', '') FOR c IN coalesce(interv_codes, []) IF translate(c, '.-', '') <> '']
      AS i
  FROM dated
)
SELECT dad_id, submission_id, patient_master_key, age_year, hospital, admission_date,
  separation_date,
  d[1] AS diag_code_1, d[2] AS diag_code_2, d[3] AS diag_code_3, d[4] AS diag_code_4,
  d[5] AS diag_code_5, d[6] AS diag_code_6, d[7] AS diag_code_7, d[8] AS diag_code_8,
  d[9] AS diag_code_9, d[10] AS diag_code_10, d[11] AS diag_code_11, d[12] AS diag_code_12,
  d[13] AS diag_code_13, d[14] AS diag_code_14, d[15] AS diag_code_15, d[16] AS diag_code_16,
  d[17] AS diag_code_17, d[18] AS diag_code_18, d[19] AS diag_code_19, d[20] AS diag_code_20,
  d[21] AS diag_code_21, d[22] AS diag_code_22, d[23] AS diag_code_23, d[24] AS diag_code_24,
  d[25] AS diag_code_25, i[1] AS interv_code_1, i[2] AS interv_code_2, i[3] AS interv_code_3,
  i[4] AS interv_code_4, i[5] AS interv_code_5, i[6] AS interv_code_6, i[7] AS interv_code_7,
  i[8] AS interv_code_8, i[9] AS interv_code_9, i[10] AS interv_code_10, i[11] AS interv_code_11,
  i[12] AS interv_code_12, i[13] AS interv_code_13, i[14] AS interv_code_14,
  i[15] AS interv_code_15, i[16] AS interv_code_16, i[17] AS interv_code_17,
  i[18] AS interv_code_18, i[19] AS interv_code_19, i[20] AS interv_code_20
FROM coded
WHERE dad_id IS NOT NULL
  AND patient_master_key BETWEEN 1 AND 1999999999
  AND admission_date IS NOT NULL AND separation_date IS NOT NULL
  AND len(d) BETWEEN 1 AND 25 AND len(i) <= 20
QUALIFY row_number() OVER (PARTITION BY dad_id ORDER BY received_at DESC, submission_id DESC) = 1
