SELECT *, coalesce(postal_code SIMILAR TO '[A-Z]\d[A-Z] \d[A-Z]\d', false) AS postal_code_valid
FROM clients_typed
