SELECT holding_id, quantity, negative_quantity FROM stg_holdings
