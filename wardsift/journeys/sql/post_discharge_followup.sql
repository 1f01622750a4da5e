WITH s AS (
  SELECT DISTINCT *
  FROM stays
  WHERE patient_master_key BETWEEN 1 AND 1999999999
    AND separation_date IS NOT NULL
)
SELECT dad_id, separation_date, msp_id AS followup_msp_id, clm_spec AS followup_specialty,
  (serv_dt - separation_date)::INT AS days_to_followup
FROM s LEFT JOIN claims c
  ON c.patient_master_key = s.patient_master_key AND serv_dt - separation_date BETWEEN 1 AND 30
QUALIFY row_number() OVER (PARTITION BY dad_id ORDER BY serv_dt, msp_id) = 1
