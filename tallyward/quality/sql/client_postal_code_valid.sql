SELECT * FROM client_check_failures WHERE check_name = 'client_postal_code_valid'
