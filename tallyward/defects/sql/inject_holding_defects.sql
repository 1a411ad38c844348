SELECT * EXCLUDE (picks, shares) REPLACE (
    if(picks['holding_currency_mismatch'] > 0, CASE currency WHEN 'CAD' THEN 'USD' WHEN 'USD' THEN 'CAD' END, currency)
        AS currency,
    if(picks['holding_orphan_client'] > 0, 'C99999', client_id) AS client_id,
    if(picks['holding_negative_quantity'] > 0 AND shares IS NOT NULL, (-shares)::VARCHAR, quantity) AS quantity
)
FROM picked_holdings
