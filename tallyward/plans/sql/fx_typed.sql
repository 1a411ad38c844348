SELECT * FROM rate_observations UNION ALL SELECT rate_date, usd_cad FROM dated_feed_rates
