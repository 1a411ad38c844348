WITH cells AS (
    SELECT *, list_position(['first_name', 'last_name', 'email', 'postal_code', 'province', 'date_of_birth',
        'advisor_id'], field) AS place
    FROM (SELECT * EXCLUDE (postal_code_valid) REPLACE (date_of_birth::VARCHAR AS date_of_birth) FROM stg_clients)
    UNPIVOT (value FOR field IN (COLUMNS(* EXCLUDE (client_id, dedupe_rank))))
),
fields AS (
    SELECT client_id, field, place, count(DISTINCT value) > 1 AS conflicts, min(dedupe_rank) > 1 AS is_lost
    FROM cells GROUP BY 1, 2, 3
)
SELECT c.*,
    coalesce((SELECT string_agg(field, ',' ORDER BY place) FROM fields f WHERE f.client_id = c.client_id AND conflicts),
        '')
        AS conflicting_columns,
    coalesce((SELECT string_agg(field, ',' ORDER BY place) FROM fields f WHERE f.client_id = c.client_id AND is_lost),
        '')
        AS lost_columns
FROM (
    SELECT client_id, count(*) AS record_count,
        count(DISTINCT (first_name, last_name, email, postal_code, province, date_of_birth, advisor_id))
            AS distinct_records
    FROM stg_clients
    WHERE client_id IS NOT NULL
    GROUP BY 1
    HAVING count(*) > 1
) c
