SELECT *
FROM (
    SELECT payload_id, entry_no, fetched_at, rate_date, PARSED_NUMBER(quote) AS usd_cad
    FROM (SELECT *, entry ->> '$.FXUSDCAD.v' AS quote FROM feed_entries)
)
WHERE usd_cad IS NOT NULL
