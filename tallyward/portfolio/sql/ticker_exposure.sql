SELECT as_of_date, ticker, count(DISTINCT client_id) AS holders, sum(quantity)::BIGINT AS net_quantity,
    sum(market_value_cad) AS value_cad, max(held) FILTER (client_id IS NOT NULL) AS largest_holder_cad,
    if(max(day_value) > 0, sum(market_value_cad) / max(day_value), NULL) AS day_weight
FROM (
    SELECT *, sum(market_value_cad) OVER (PARTITION BY as_of_date, ticker, client_id) AS held,
        sum(market_value_cad) OVER (PARTITION BY as_of_date) AS day_value
    FROM fct_holding
    WHERE isfinite(market_value_cad)
)
GROUP BY 1, 2
