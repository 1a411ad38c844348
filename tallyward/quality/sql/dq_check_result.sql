SELECT * EXCLUDE (run_id, run_ts) FROM dq_report WHERE starts_with(check_name, 'client_')
