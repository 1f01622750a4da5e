SELECT msp_id, year(serv_dt)::INT AS service_year,
  try_cast(year(serv_dt) - clnt_birth_year AS INT) AS age
FROM claims
