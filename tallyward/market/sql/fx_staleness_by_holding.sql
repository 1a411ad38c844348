SELECT holding_id, currency, as_of_date, rate_date AS last_published, (as_of_date - rate_date)::INTEGER AS age_days
FROM stg_holdings ASOF JOIN (SELECT DISTINCT rate_date FROM rate_observations) ON as_of_date >= rate_date
WHERE as_of_date - rate_date > 4
