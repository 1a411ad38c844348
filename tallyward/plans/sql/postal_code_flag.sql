SELECT client_id, postal_code, postal_code_valid FROM stg_clients
