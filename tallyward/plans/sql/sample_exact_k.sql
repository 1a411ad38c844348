SELECT row_number() OVER (
    ORDER BY md5('20260919:sample:' || holding_id), holding_id, client_id, ticker, quantity, book_value, currency,
        as_of_date
)::INTEGER AS pick_no, *
FROM raw_holdings
WHERE holding_id IS NOT NULL
QUALIFY pick_no <= 1000
