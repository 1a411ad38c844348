SELECT DISTINCT * FROM raw_prices
