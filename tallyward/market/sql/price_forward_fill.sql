SELECT d.ticker, d.price_date, close_price, c.price_date AS source_date,
    c.price_date < d.price_date AS is_carried_forward
FROM date_spine d ASOF JOIN daily_closes c ON d.ticker = c.ticker AND d.price_date >= c.price_date
