SELECT holding_id, quantity, close_price, market_value_local FROM fct_holding
