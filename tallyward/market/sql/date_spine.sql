SELECT ticker, first_day + unnest(range(last_day - first_day + 8))::INTEGER AS price_date
FROM (SELECT ticker, min(price_date) AS first_day, max(price_date) AS last_day FROM daily_closes GROUP BY 1)
