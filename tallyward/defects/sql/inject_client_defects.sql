WITH broken AS (
    SELECT * REPLACE (
        if(picks['client_email_null'] > 0, NULL, email) AS email,
        if(picks['client_name_formatting'] > 0, '  ' || UPPER_CASED(last_name) || ' ', last_name) AS last_name,
        coalesce(['98101', 'V8P', '', 'N/A'][(picks['client_postal_invalid'] - 1) % 4 + 1], postal_code) AS postal_code,
        if(picks['client_dob_future'] > 0, '2031-04-02', date_of_birth) AS date_of_birth
    )
    FROM picked_clients
)
SELECT * EXCLUDE (picks) FROM broken
UNION ALL
SELECT * EXCLUDE (picks) REPLACE (UPPER_CASED(first_name) AS first_name)
FROM broken WHERE picks['client_duplicate_id'] > 0
