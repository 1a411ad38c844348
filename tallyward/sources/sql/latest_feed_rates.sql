SELECT rate_date, usd_cad, payload_id
FROM dated_feed_rates
QUALIFY row_number() OVER (PARTITION BY rate_date ORDER BY fetched_at DESC, payload_id DESC, entry_no DESC) = 1
