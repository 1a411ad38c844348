SELECT ticker, min(price_date) AS first_date, max(price_date) AS last_date, count(*) AS priced_days, close_price
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY price_date)
        - row_number() OVER (PARTITION BY ticker, close_price ORDER BY price_date) AS run
    FROM daily_closes
)
GROUP BY ticker, close_price, run
HAVING count(*) >= 5
