-- How each branch's number of statements changed since its previous active month.
CREATE OR REPLACE TABLE marts.branch_growth AS
SELECT
    branch,
    month_start,
    statements,
    statements - lag(statements) OVER (PARTITION BY branch ORDER BY month_start) AS change
FROM branch_months;
