SELECT check_name, failing_rows, sample_keys
FROM dq_report WHERE check_name IN (SELECT check_name FROM holding_check_failures)
