SELECT holding_id, client_id, NOT EXISTS (SELECT 1 FROM dim_client c WHERE c.client_id = h.client_id) AS orphan_client
FROM stg_holdings h
