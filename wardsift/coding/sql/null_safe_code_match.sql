SELECT msp_id,
  list_has_any([diag_cd, diag_cd_2, diag_cd_3], ['493', '496']) AS is_airway,
  list_has_any([diag_cd, diag_cd_2, diag_cd_3], ['410', '428']) AS is_cardiac,
  NOT (is_airway OR is_cardiac) AS is_neither
FROM claims
