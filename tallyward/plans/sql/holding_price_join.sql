SELECT holding_id, h.ticker, as_of_date, close_price
FROM stg_holdings h LEFT JOIN stg_prices p ON h.ticker = p.ticker AND as_of_date = price_date
