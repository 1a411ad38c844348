WITH valued AS (SELECT *, if(isfinite(market_value_cad), market_value_cad, NULL) AS value FROM fct_holding)
SELECT client_id, as_of_date, count(*) AS holdings, count(value) AS valued_holdings,
    coalesce(sum(value), 0) AS orphan_value_cad,
    if(max(day_value) > 0, coalesce(sum(value), 0) / max(day_value), NULL) AS share_of_day
FROM (SELECT *, sum(value) OVER (PARTITION BY as_of_date) AS day_value FROM valued)
WHERE orphan_client
GROUP BY 1, 2
