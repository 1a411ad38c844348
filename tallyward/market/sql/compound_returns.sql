SELECT price_date, ticker,
    round(start_price * exp(sum(if(isfinite(log_return), log_return, 0))
        OVER (PARTITION BY ticker ORDER BY price_date)), 2)
        AS close_price,
    currency
FROM (SELECT DISTINCT * FROM fund_returns WHERE ticker IS NOT NULL AND price_date IS NOT NULL)
