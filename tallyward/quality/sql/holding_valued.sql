SELECT * FROM holding_check_failures WHERE check_name = 'holding_valued'
