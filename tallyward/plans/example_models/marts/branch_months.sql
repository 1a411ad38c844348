-- Statements, holdings and value per branch and month.
SELECT
    b.branch,
    trunc(s.as_of_date, 'month') AS month_start,
    count(*) AS statements,
    sum(s.holdings) AS holdings,
    sum(s.value_cad) AS value_cad
FROM fct_statement s
JOIN dim_client c USING (client_id)
LEFT JOIN stg_branches b USING (advisor_id)
GROUP BY ALL
