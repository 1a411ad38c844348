SELECT * FROM holding_check_failures WHERE check_name = 'holding_currency_consistent'
