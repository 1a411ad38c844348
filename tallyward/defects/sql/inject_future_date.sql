SELECT * EXCLUDE (picks) REPLACE (
    if(picks['client_dob_future'] > 0, '2031-04-02', date_of_birth) AS date_of_birth
)
FROM picked_clients
