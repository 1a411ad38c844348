WITH days AS (
    SELECT first_day + unnest(range(last_day - first_day + 8))::INTEGER AS day
    FROM (SELECT min(rate_date) AS first_day, max(rate_date) AS last_day FROM fx_snapshot_upsert)
),
revised AS (
    SELECT day AS rate_date, usd_cad, day > s.rate_date AS is_carried_forward
    FROM days ASOF JOIN fx_snapshot_upsert s ON day >= s.rate_date
),
affected AS (
    SELECT DISTINCT rate_date AS as_of_date
    FROM ((FROM stg_fx EXCEPT ALL FROM revised) UNION ALL (FROM revised EXCEPT ALL FROM stg_fx))
),
revalued AS (
    SELECT as_of_date, quantity * close_price * CASE h.currency WHEN 'CAD' THEN 1 WHEN 'USD' THEN usd_cad END AS value
    FROM stg_holdings h
    LEFT JOIN stg_prices p ON h.ticker = p.ticker AND as_of_date = price_date
    LEFT JOIN revised ON as_of_date = rate_date
)
SELECT as_of_date, b.n AS rows_before, a.n AS rows_after, b.value AS value_before_cad, a.value AS value_after_cad
FROM affected
JOIN (
    SELECT as_of_date, count(*) AS n, coalesce(sum(market_value_cad) FILTER (isfinite(market_value_cad)), 0) AS value
    FROM fct_holding GROUP BY ALL
) b USING (as_of_date)
JOIN (
    SELECT as_of_date, count(*) AS n, coalesce(sum(value) FILTER (isfinite(value)), 0) AS value
    FROM revalued GROUP BY as_of_date
) a USING (as_of_date)
