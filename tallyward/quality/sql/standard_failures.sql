SELECT * FROM client_check_failures
UNION ALL SELECT * FROM holding_check_failures
UNION ALL SELECT * FROM fx_check_failures
