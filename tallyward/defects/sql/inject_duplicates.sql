SELECT * EXCLUDE (picks) FROM picked_clients
UNION ALL
SELECT * EXCLUDE (picks) REPLACE (UPPER_CASED(first_name) AS first_name)
FROM picked_clients WHERE picks['client_duplicate_id'] > 0
