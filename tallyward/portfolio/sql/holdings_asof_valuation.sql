SELECT holding_id, h.ticker, quantity, currency, as_of_date, close_price, source_date AS price_source_date,
    is_carried_forward AS price_carried_forward, usd_cad,
    quantity * close_price * CASE currency WHEN 'CAD' THEN 1 WHEN 'USD' THEN usd_cad END AS market_value_cad
FROM stg_holdings h
LEFT JOIN price_forward_fill p ON p.ticker = h.ticker AND price_date = as_of_date
LEFT JOIN (SELECT DISTINCT rate_date, usd_cad FROM stg_fx) ON rate_date = as_of_date
