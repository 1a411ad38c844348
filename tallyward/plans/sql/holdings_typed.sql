SELECT holding_id, client_id, UPPER_CASED(ticker) AS ticker, try_cast(round(quantity) AS INTEGER) AS quantity,
    book_value, UPPER_CASED(currency) AS currency, as_of_date
FROM (
    SELECT TRIMMED(holding_id) AS holding_id, TRIMMED(client_id) AS client_id, TRIMMED(ticker) AS ticker,
        PARSED_NUMBER(quantity) AS quantity, PARSED_NUMBER(book_value) AS book_value,
        TRIMMED(currency) AS currency, PARSED_DATE(as_of_date) AS as_of_date
    FROM raw_holdings
)
