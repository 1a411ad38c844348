SELECT as_of_date, cause, count(*) AS holdings, count(DISTINCT ticker) AS tickers
FROM (
    SELECT as_of_date, ticker, CASE
        WHEN as_of_date IS NULL THEN 'bad_date'
        WHEN quantity IS NULL THEN 'bad_quantity'
        WHEN currency IS NULL OR currency NOT IN ('CAD', 'USD') THEN 'bad_currency'
        WHEN NOT EXISTS (SELECT 1 FROM stg_prices p WHERE p.ticker = f.ticker) THEN 'unknown_ticker'
        WHEN NOT EXISTS (SELECT 1 FROM stg_prices p WHERE p.price_date = f.as_of_date) THEN 'market_closed'
        WHEN close_price IS NULL THEN 'missing_price'
        ELSE 'missing_rate' END AS cause
    FROM fct_holding f
    WHERE market_value_cad IS NULL
)
GROUP BY 1, 2
