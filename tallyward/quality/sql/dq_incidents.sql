WITH runs AS (
    SELECT check_name, run_ts, bool_or(status IN ('fail', 'error')) AS bad, bool_or(status = 'error') AS broke,
        max(failing_rows) FILTER (status = 'fail') AS peak
    FROM dq_history GROUP BY 1, 2
),
numbered AS (
    SELECT *, lead(run_ts) OVER w AS next_ts, count(*) FILTER (NOT bad) OVER w AS good_so_far
    FROM runs WINDOW w AS (PARTITION BY check_name ORDER BY run_ts)
)
SELECT check_name, min(run_ts) AS started_at, max(run_ts) AS last_bad_at, last(next_ts ORDER BY run_ts) AS resolved_at,
    count(*) AS bad_runs, count(*) FILTER (broke) AS error_runs, max(peak) AS peak_failing_rows
FROM numbered WHERE bad
GROUP BY check_name, good_so_far
