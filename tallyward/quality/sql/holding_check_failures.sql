SELECT check_name, 'critical' AS severity, holding_id AS failing_key
FROM (
    SELECT holding_id, unnest([
        if(orphan_client, 'holding_client_fk', NULL),
        if(currency_mismatch, 'holding_currency_consistent', NULL),
        if(negative_quantity, 'holding_quantity_positive', NULL),
        if(market_value_cad IS NULL, 'holding_valued', NULL),
        if(close_price IS NULL, 'price_present_for_holdings', NULL),
        if(occurrence = 2, 'holding_id_unique', NULL)
    ]) AS check_name
    FROM (SELECT *, row_number() OVER (PARTITION BY holding_id) AS occurrence FROM fct_holding)
)
WHERE check_name IS NOT NULL
