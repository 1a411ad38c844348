SELECT s.as_of_date, s.n AS staged_rows, f.n AS fact_rows, s.shares AS staged_quantity, f.shares AS fact_quantity,
    valued_rows, s.n = f.n AND s.shares = f.shares AS balanced
FROM (SELECT as_of_date, count(*) AS n, coalesce(sum(quantity), 0)::BIGINT AS shares FROM stg_holdings GROUP BY 1) s
JOIN (
    SELECT as_of_date, count(*) AS n, coalesce(sum(quantity), 0)::BIGINT AS shares,
        count(*) FILTER (isfinite(market_value_cad)) AS valued_rows
    FROM fct_holding GROUP BY 1
) f ON s.as_of_date IS NOT DISTINCT FROM f.as_of_date
