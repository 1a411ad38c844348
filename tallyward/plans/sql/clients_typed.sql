SELECT client_id, first_name, last_name, nullif(LOWER_CASED(email), '') AS email,
    UPPER_CASED(postal_code) AS postal_code, province, date_of_birth, advisor_id
FROM (
    SELECT TRIMMED(client_id) AS client_id, TRIMMED(first_name) AS first_name, TRIMMED(last_name) AS last_name,
        TRIMMED(email) AS email, TRIMMED(postal_code) AS postal_code, TRIMMED(province) AS province,
        PARSED_DATE(date_of_birth) AS date_of_birth, TRIMMED(advisor_id) AS advisor_id
    FROM raw_clients
)
