SELECT '20260918T220000Z' AS run_id, TIMESTAMPTZ '2026-09-18 22:00:00+00' AS run_ts, check_name, severity,
    if(n > 0, 'fail', 'pass') AS status, coalesce(n, 0) AS failing_rows, coalesce(sample_keys, '') AS sample_keys
FROM (
    SELECT unnest(['client_email_present', 'client_postal_code_valid', 'client_row_count_plausible', 'fx_rate_fresh'])
        AS check_name,
        'warning' AS severity
    UNION ALL
    SELECT unnest([
        'client_id_unique', 'client_dob_not_future', 'client_advisor_fk', 'holding_client_fk',
        'holding_currency_consistent', 'holding_quantity_positive', 'holding_valued',
        'price_present_for_holdings', 'holding_id_unique', 'fx_rate_plausible'
    ]), 'critical'
)
LEFT JOIN (
    SELECT check_name, count(*) AS n,
        array_to_string(list(coalesce(failing_key, 'NULL') ORDER BY failing_key)[:5], ', ') AS sample_keys
    FROM standard_failures GROUP BY ALL
) USING (check_name)
