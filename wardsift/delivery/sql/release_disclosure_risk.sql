WITH s AS (
  SELECT DISTINCT *
  FROM stays
  WHERE admission_date >= '2021-01-01' AND separation_date <= '2021-12-31'
    AND patient_master_key BETWEEN 1 AND 1999999999
),
look_alikes AS (
  SELECT age_step, shows_hospital, count(*) AS records,
    count(DISTINCT patient_master_key) AS patients
  FROM (
    SELECT *, unnest([true, false]) AS shows_hospital
    FROM (SELECT *, unnest([1, 5, 10, 20]) AS age_step FROM s)
  )
  GROUP BY age_step, shows_hospital, gender, floor(age_year / age_step),
    CASE WHEN shows_hospital THEN hospital END
)
SELECT age_step, shows_hospital, count(*) AS group_count,
  coalesce(sum(records) FILTER (patients < 5), 0)::BIGINT AS exposed_stays,
  exposed_stays / sum(records) AS exposed_share
FROM look_alikes
GROUP BY age_step, shows_hospital
