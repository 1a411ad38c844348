SELECT rate_date, usd_cad FROM feed_flatten ORDER BY ALL
