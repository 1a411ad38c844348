SELECT * EXCLUDE (picks, shares) REPLACE (
    if(picks['holding_currency_mismatch'] > 0, CASE currency WHEN 'CAD' THEN 'USD' WHEN 'USD' THEN 'CAD' END, currency)
        AS currency
)
FROM picked_holdings
