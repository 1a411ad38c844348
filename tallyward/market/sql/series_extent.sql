SELECT source, series, count(*) AS row_count, count(DISTINCT day) AS day_count, min(day) AS first_date,
    max(day) AS last_date
FROM (
    SELECT 'prices' AS source, ticker AS series, price_date AS day FROM stg_prices
    WHERE price_date IS NOT NULL AND close_price IS NOT NULL
    UNION ALL SELECT 'fx', 'FXUSDCAD', rate_date FROM rate_observations
)
GROUP BY 1, 2
