SELECT *, holdings * (greatest(price_rows, 1) * greatest(rate_rows, 1) - 1) AS extra_fact_rows
FROM (
    SELECT *,
        (SELECT count(*) FROM stg_prices p WHERE p.ticker = h.ticker AND price_date = as_of_date) AS price_rows,
        (SELECT count(*) FROM stg_fx WHERE rate_date = as_of_date) AS rate_rows,
        (
            SELECT count(DISTINCT close_price) FROM stg_prices p
            WHERE p.ticker = h.ticker AND price_date = as_of_date AND isfinite(close_price)
        ) AS distinct_closes
    FROM (SELECT ticker, as_of_date, count(*) AS holdings
        FROM stg_holdings WHERE as_of_date IS NOT NULL GROUP BY 1, 2) h
)
WHERE price_rows > 1 OR rate_rows > 1
