WITH records AS (
  SELECT patient_master_key, dad_id, admission_date AS day, gender AS sex FROM stays
  UNION BY NAME
  SELECT patient_master_key, msp_id, serv_dt AS day, clnt_gndr AS sex, clnt_birth_year AS born
  FROM claims
),
voted AS (
  SELECT *, count(born) OVER (PARTITION BY patient_master_key, born) AS votes,
    coalesce(sex = 'F', false)::INT AS f, coalesce(sex = 'M', false)::INT AS m
  FROM records
  WHERE patient_master_key BETWEEN 1 AND 1999999999
)
SELECT patient_master_key, count(dad_id) AS stay_count, count(msp_id) AS claim_count,
  min(day) AS first_date, max(day) AS last_date,
  CASE WHEN sum(f) > sum(m) THEN 'F' WHEN sum(m) > sum(f) THEN 'M' END AS gender,
  first(born ORDER BY votes DESC, born) AS birth_year,
  (sum(f) > 0 AND sum(m) > 0) OR count(DISTINCT born) > 1 AS has_conflict
FROM voted
GROUP BY ALL
