WITH s AS (
  SELECT DISTINCT *, (separation_date - admission_date)::INT AS days,
    isfinite(cmg_expct_stay_days) AND cmg_expct_stay_days > 0 AS has_expected
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND admission_date <= separation_date
)
SELECT hospital, cmg_mcc_label, count(*) AS stay_count,
  list(days ORDER BY days)[(5 * count(*) + 9) // 10] AS median_days,
  list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
  sum(days) FILTER (has_expected) / sum(cmg_expct_stay_days) FILTER (has_expected)
    AS observed_to_expected,
  avg(grpr_riw) FILTER (isfinite(grpr_riw)) AS mean_riw,
  coalesce(sum(alc_days), 0)::BIGINT AS alc_total
FROM s
GROUP BY ALL
