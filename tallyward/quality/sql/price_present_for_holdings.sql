SELECT * FROM holding_check_failures WHERE check_name = 'price_present_for_holdings'
