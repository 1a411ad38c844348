SELECT * FROM client_check_failures WHERE check_name = 'client_advisor_fk'
