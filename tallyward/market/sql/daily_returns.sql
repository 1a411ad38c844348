SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY price_date) AS previous_close,
    ln(close_price) - ln(previous_close) AS log_return
FROM daily_closes
QUALIFY previous_close IS NOT NULL
