SELECT holding_id, as_of_date, usd_cad, is_carried_forward AS fx_carried_forward
FROM stg_holdings LEFT JOIN stg_fx ON as_of_date = rate_date
