SELECT holding_id, currency, market_value_local, usd_cad, market_value_cad FROM fct_holding
