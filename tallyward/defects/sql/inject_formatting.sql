SELECT * EXCLUDE (picks) REPLACE (
    if(picks['client_name_formatting'] > 0, '  ' || UPPER_CASED(last_name) || ' ', last_name) AS last_name
)
FROM picked_clients
