SELECT *, market_value_local * CASE currency WHEN 'CAD' THEN 1 WHEN 'USD' THEN usd_cad END AS market_value_cad
FROM (
    SELECT h.* EXCLUDE (expected_currency), close_price, usd_cad, is_carried_forward AS fx_carried_forward,
        NOT EXISTS (SELECT 1 FROM dim_client c WHERE c.client_id = h.client_id) AS orphan_client,
        quantity * close_price AS market_value_local
    FROM stg_holdings h
    LEFT JOIN stg_prices p ON h.ticker = p.ticker AND as_of_date = price_date
    LEFT JOIN stg_fx ON as_of_date = rate_date
)
