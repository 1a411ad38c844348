SELECT rate_date, row_number() OVER (PARTITION BY rate_date ORDER BY fetched_at, payload_id, entry_no) AS revision_no,
    payload_id, entry_no, fetched_at, old_rate, usd_cad AS new_rate
FROM (
    SELECT *, lag(usd_cad) OVER (PARTITION BY rate_date ORDER BY fetched_at, payload_id, entry_no) AS old_rate
    FROM dated_feed_rates
    WHERE isfinite(usd_cad)
)
WHERE old_rate <> usd_cad
