SELECT holding_id, currency, expected_currency, currency_mismatch FROM stg_holdings
