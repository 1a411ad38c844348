SELECT *, failed_checks <> '' AS quarantined
FROM (
    SELECT holding_id, client_id, ticker, as_of_date, market_value_cad, concat_ws(',',
        if(orphan_client, 'holding_client_fk', NULL),
        if(currency_mismatch, 'holding_currency_consistent', NULL),
        if(count(*) OVER (PARTITION BY holding_id) > 1, 'holding_id_unique', NULL),
        if(negative_quantity, 'holding_quantity_positive', NULL),
        if(market_value_cad IS NULL, 'holding_valued', NULL),
        if(close_price IS NULL, 'price_present_for_holdings', NULL)
    ) AS failed_checks
    FROM fct_holding
)
