SELECT client_id, email, postal_code_valid, first_name, dedupe_rank FROM stg_clients
