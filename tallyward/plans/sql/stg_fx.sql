WITH published AS (SELECT rate_date, max(usd_cad) AS usd_cad FROM rate_observations GROUP BY ALL),
days AS (
    SELECT first_day + unnest(range(last_day - first_day + 8))::INTEGER AS day
    FROM (SELECT min(rate_date) AS first_day, max(rate_date) AS last_day FROM published)
)
SELECT rate_date, p.usd_cad, false AS is_carried_forward FROM rate_observations JOIN published p USING (rate_date)
UNION ALL
SELECT day, usd_cad, true FROM days ASOF JOIN published ON day >= rate_date WHERE day > rate_date
