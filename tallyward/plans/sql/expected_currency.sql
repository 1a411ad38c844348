SELECT holding_id, ticker, expected_currency FROM stg_holdings
