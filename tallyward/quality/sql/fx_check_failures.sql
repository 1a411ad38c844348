SELECT 'fx_rate_fresh' AS check_name, 'warning' AS severity, holding_id AS failing_key
FROM fct_holding
WHERE fx_carried_forward AND as_of_date > (SELECT max(rate_date) + 4 FROM rate_observations)
UNION ALL
SELECT 'fx_rate_plausible', 'critical', strftime(rate_date, '%Y-%m-%d') FROM stg_fx WHERE usd_cad < 1 OR usd_cad > 2
