-- One row per client statement, valued where its holdings can be.
SELECT
    client_id,
    as_of_date,
    count(*) AS holdings,
    sum(market_value_cad) FILTER (WHERE abs(market_value_cad) < double('inf')) AS value_cad
FROM fct_holding
WHERE NOT orphan_client AND as_of_date IS NOT NULL
GROUP BY client_id, as_of_date
