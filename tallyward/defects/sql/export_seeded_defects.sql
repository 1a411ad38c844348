SELECT defect, id AS defect_key,
    row_number() OVER (PARTITION BY defect ORDER BY md5('20260919:' || defect || ':' || id), id)::INTEGER AS pick_no
FROM (
    VALUES ('client_email_null', 18), ('client_name_formatting', 25), ('client_postal_invalid', 14),
        ('client_dob_future', 7), ('client_duplicate_id', 12), ('holding_currency_mismatch', 22),
        ('holding_orphan_client', 15), ('holding_negative_quantity', 9)
) plan(defect, k)
JOIN (
    SELECT 'client' AS subject, TRIMMED(client_id) AS id FROM raw_clients
    UNION SELECT 'holding', TRIMMED(holding_id) FROM raw_holdings
) ON subject = split_part(defect, '_', 1) AND id <> ''
QUALIFY pick_no <= k
