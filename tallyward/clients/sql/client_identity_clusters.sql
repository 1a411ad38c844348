WITH RECURSIVE people AS (
    SELECT *, LOWER_CASED(last_name) AS surname, nullif(date_of_birth, DATE '1900-01-01') AS born
    FROM dim_client WHERE client_id IS NOT NULL
),
links AS (
    SELECT a.client_id AS one, b.client_id AS other
    FROM people a JOIN people b ON a.born = b.born AND (
        a.email = b.email
            OR (a.postal_code_valid AND a.postal_code = b.postal_code AND a.surname <> '' AND a.surname = b.surname)
    )
),
reached(client_id, other) AS (
    SELECT client_id, client_id FROM people
    UNION
    SELECT client_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT client_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1
