SELECT client_id, as_of_date, advisor_id, count(*) AS holdings, count(*) - count(value) AS unvalued_holdings,
    coalesce(sum(value), 0) AS aum_cad, coalesce(sum(value) FILTER (currency = 'USD'), 0) AS usd_aum_cad,
    coalesce(sum(value) FILTER (currency_mismatch OR negative_quantity), 0) AS flagged_aum_cad,
    rank() OVER (PARTITION BY client_id ORDER BY as_of_date DESC) = 1 AS is_latest
FROM (SELECT *, if(isfinite(market_value_cad), market_value_cad, NULL) AS value FROM fct_holding)
JOIN dim_client USING (client_id)
WHERE as_of_date IS NOT NULL
GROUP BY 1, 2, 3
