SELECT * EXCLUDE (description) FROM dq_history
UNION ALL SELECT * FROM dq_report WHERE starts_with(check_name, 'client_')
