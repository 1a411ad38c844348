SELECT PARSED_DATE(price_date) AS price_date, UPPER_CASED(ticker) AS ticker,
    PARSED_NUMBER(close_price) AS close_price, UPPER_CASED(currency) AS currency
FROM (SELECT * REPLACE (TRIMMED(ticker) AS ticker, TRIMMED(currency) AS currency) FROM raw_prices)
