WITH c AS (
  SELECT DISTINCT * FROM claims WHERE patient_master_key BETWEEN 1 AND 1999999999
),
strata AS (
  SELECT patient_master_key, arg_max({gender: clnt_gndr, born: clnt_birth_year}, msp_id) AS stratum
  FROM c
  WHERE clnt_gndr IS NOT NULL AND clnt_birth_year IS NOT NULL
  GROUP BY ALL
),
onsets AS (
  SELECT patient_master_key, min(12 * year(admission_date) + month(admission_date)) AS onset
  FROM stays
  WHERE list_bool_or([left(code, 3) = 'I21' FOR code IN [*COLUMNS('^diag_code_')]])
  GROUP BY ALL
),
spending AS (
  SELECT patient_master_key, 12 * year(serv_dt) + month(serv_dt) AS month_no, sum(expd_amt) AS total
  FROM c
  GROUP BY ALL
),
months AS (
  SELECT month_no - onset AS relative_month, coalesce(total, 0) AS spent,
    avg(coalesce(total, 0)) FILTER (onset IS NULL) OVER (PARTITION BY stratum, month_no) AS usual
  FROM (SELECT *, unnest(range(12 * 2019 + 1, 12 * 2023 + 1)) AS month_no FROM strata)
  LEFT JOIN onsets USING (patient_master_key)
  LEFT JOIN spending USING (patient_master_key, month_no)
  QUALIFY usual IS NOT NULL
)
SELECT relative_month::INT AS relative_month, count(spent) AS case_count,
  avg(spent) AS observed_mean, avg(usual) AS expected_mean,
  observed_mean - expected_mean AS excess_mean
FROM range(-12, 13) lines(relative_month) LEFT JOIN months USING (relative_month)
GROUP BY relative_month
