SELECT * EXCLUDE (picks, shares) REPLACE (
    if(picks['holding_negative_quantity'] > 0 AND shares IS NOT NULL, (-shares)::VARCHAR, quantity) AS quantity
)
FROM picked_holdings
