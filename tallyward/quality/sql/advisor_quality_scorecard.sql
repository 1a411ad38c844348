WITH judged AS (
    SELECT advisor_id, 'client' AS kind,
        email IS NULL OR NOT postal_code_valid OR date_of_birth > DATE '2026-09-18' AS fails
    FROM dim_client
    UNION ALL
    SELECT advisor_id, 'holding', currency_mismatch OR negative_quantity OR market_value_cad IS NULL
    FROM fct_holding JOIN dim_client USING (client_id)
)
SELECT advisor_id, EXISTS (SELECT 1 FROM dim_advisor a WHERE a.advisor_id = j.advisor_id) AS known_advisor,
    count(*) FILTER (kind = 'client') AS clients, count(*) FILTER (kind = 'client' AND fails) AS failing_clients,
    count(*) FILTER (kind = 'holding') AS holdings, count(*) FILTER (kind = 'holding' AND fails) AS failing_holdings,
    count(*) FILTER (fails) / count(*) AS failure_rate
FROM judged j
GROUP BY advisor_id
