SELECT *, row_number() OVER (
    PARTITION BY client_id
    ORDER BY email IS NULL, NOT postal_code_valid,
        first_name, last_name, email, postal_code, province, date_of_birth, advisor_id
) AS dedupe_rank
FROM cleaned_clients
