SELECT * EXCLUDE (picks, shares) REPLACE (
    if(picks['holding_orphan_client'] > 0, 'C-MISSING', client_id) AS client_id
)
FROM picked_holdings
