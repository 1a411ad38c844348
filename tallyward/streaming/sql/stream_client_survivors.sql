SELECT d.*, (SELECT count(*) FROM stg_clients s WHERE s.client_id IS NOT DISTINCT FROM d.client_id) AS records_seen
FROM dim_client d
