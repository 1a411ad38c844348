SELECT ticker, price_date, max(close_price) AS close_price
FROM stg_prices
WHERE ticker IS NOT NULL AND price_date IS NOT NULL AND isfinite(close_price) AND close_price > 0
GROUP BY 1, 2
