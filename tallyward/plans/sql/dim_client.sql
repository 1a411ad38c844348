SELECT client_id, unnest(first(record ORDER BY merit DESC, details))
FROM (
    SELECT
        client_id,
        2 * CAST(email IS NOT NULL AS INTEGER) + CAST(postal_code_valid AS INTEGER) AS merit,
        (first_name, last_name, email, postal_code, province, date_of_birth, advisor_id) AS details,
        struct_pack(
            first_name, last_name, email, postal_code, postal_code_valid, province, date_of_birth, advisor_id
        ) AS record
    FROM cleaned_clients
)
GROUP BY client_id
