SELECT rate_date, coalesce(fed.usd_cad, held.usd_cad) AS usd_cad, held.usd_cad AS previous_usd_cad,
    CASE WHEN held.usd_cad IS NULL THEN 'inserted' WHEN fed.usd_cad <> held.usd_cad THEN 'updated' ELSE 'unchanged' END
        AS merge_action
FROM (SELECT DISTINCT rate_date, usd_cad FROM stg_fx WHERE NOT is_carried_forward) held
FULL JOIN latest_feed_rates fed USING (rate_date)
