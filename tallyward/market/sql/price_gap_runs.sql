WITH trading AS (SELECT rate_date, row_number() OVER (ORDER BY rate_date) AS day_no
    FROM (SELECT DISTINCT rate_date FROM rate_observations)),
missing AS (
    SELECT s.ticker, rate_date, day_no - row_number() OVER (PARTITION BY s.ticker ORDER BY rate_date) AS run
    FROM (SELECT ticker, min(price_date) AS first_day, max(price_date) AS last_day FROM daily_closes GROUP BY 1) s
    JOIN trading ON rate_date BETWEEN first_day AND last_day
    ANTI JOIN daily_closes c ON c.ticker = s.ticker AND price_date = rate_date
)
SELECT ticker, min(rate_date) AS gap_start, max(rate_date) AS gap_end, count(*) AS missing_days
FROM missing GROUP BY ticker, run
