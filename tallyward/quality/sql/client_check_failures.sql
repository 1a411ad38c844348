SELECT 'client_id_unique' AS check_name, 'critical' AS severity, client_id AS failing_key
FROM stg_clients WHERE dedupe_rank = 2
UNION ALL SELECT 'client_email_present', 'warning', client_id FROM dim_client WHERE email IS NULL
UNION ALL SELECT 'client_postal_code_valid', 'warning', client_id FROM dim_client WHERE postal_code_valid = false
UNION ALL SELECT 'client_dob_not_future', 'critical', client_id FROM dim_client WHERE date_of_birth > DATE '2026-09-18'
UNION ALL SELECT 'client_advisor_fk', 'critical', client_id FROM dim_client ANTI JOIN dim_advisor USING (advisor_id)
UNION ALL SELECT 'client_row_count_plausible', 'warning', 'row_count'
    FROM (SELECT count(*) AS n FROM dim_client) WHERE n < 400 OR n > 800
