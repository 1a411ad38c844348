SELECT * EXCLUDE (picks) REPLACE (
    if(picks['client_email_null'] > 0, NULL, email) AS email
)
FROM picked_clients
