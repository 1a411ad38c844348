SELECT payload_id, entry_no::INTEGER AS entry_no, fetched_at, entry,
    if(json_type(entry, '$.d') = 'VARCHAR', nullif(entry ->> '$.d', ''), NULL) AS rate_date
FROM (
    SELECT payload_id, fetched_at, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM (
        SELECT *, json_extract(if(json_valid(body), body, NULL), '$.observations[*]') AS entries
        FROM fx_payloads
        WHERE http_status < 400
    )
)
