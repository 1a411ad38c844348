SELECT * EXCLUDE (picks) REPLACE (
    coalesce(['98101', 'V8P', '', 'N/A'][(picks['client_postal_invalid'] - 1) % 4 + 1], postal_code) AS postal_code
)
FROM picked_clients
