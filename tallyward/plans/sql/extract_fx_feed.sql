WITH newest AS (SELECT payload_id FROM feed_flatten ORDER BY fetched_at DESC, payload_id DESC LIMIT 1),
lines AS (
    SELECT rate_date, usd_cad, payload_id FROM feed_flatten JOIN newest USING (payload_id)
    UNION ALL
    SELECT nullif(rate_date, ''), PARSED_NUMBER(usd_cad), NULL FROM raw_fx_usdcad WHERE NOT EXISTS (FROM newest)
)
SELECT row_number() OVER (ORDER BY rate_date, usd_cad) AS line_no, *, payload_id IS NULL AS from_cache FROM lines
