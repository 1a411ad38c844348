SELECT *, (log_return - avg(log_return) OVER recent) / stddev_samp(log_return) OVER recent AS z_score
FROM daily_returns
WINDOW recent AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20 AND stddev_samp(log_return) OVER recent > 0.000001 AND abs(z_score) > 5
