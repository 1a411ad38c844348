WITH days AS (SELECT DISTINCT rate_date AS value_date, usd_cad FROM stg_fx),
statements AS (
    SELECT *, lead(as_of_date, 1, DATE '9999-12-31') OVER (PARTITION BY client_id ORDER BY as_of_date) AS replaced_on
    FROM (SELECT DISTINCT client_id, as_of_date
        FROM stg_holdings WHERE client_id IS NOT NULL AND as_of_date IS NOT NULL)
),
held AS (
    SELECT value_date, quantity * close_price * CASE currency WHEN 'CAD' THEN 1 WHEN 'USD' THEN usd_cad END AS value
    FROM stg_holdings h
    JOIN statements USING (client_id, as_of_date)
    JOIN days ON value_date >= as_of_date AND value_date < replaced_on
    LEFT JOIN price_forward_fill p ON p.ticker = h.ticker AND price_date = value_date
)
SELECT value_date, count(held.value_date) AS positions, count(*) FILTER (isfinite(value)) AS valued_positions,
    coalesce(sum(value) FILTER (isfinite(value)), 0) AS aum_cad
FROM days LEFT JOIN held USING (value_date)
GROUP BY 1
