SELECT *, close_price IS NULL AS is_gap FROM date_spine LEFT JOIN daily_closes USING (ticker, price_date)
