SELECT check_name, run_ts, failing_rows, median(failing_rows::DOUBLE) OVER earlier AS baseline
FROM (
    SELECT check_name, run_ts, max(failing_rows) AS failing_rows
    FROM dq_history WHERE status = 'fail' AND failing_rows IS NOT NULL GROUP BY 1, 2
)
WINDOW earlier AS (PARTITION BY check_name ORDER BY run_ts ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 3 AND failing_rows > 3 * baseline
