SELECT * FROM fx_check_failures WHERE check_name = 'fx_rate_plausible'
