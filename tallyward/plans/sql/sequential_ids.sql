SELECT printf('H%06d', row_number() OVER (
    ORDER BY client_id, as_of_date, ticker, holding_id, quantity, book_value, currency
)) AS new_holding_id, *
FROM raw_holdings
