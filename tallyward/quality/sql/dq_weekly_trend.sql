WITH weeks AS (
    SELECT check_name, date_trunc('week', make_timestamp(epoch_us(run_ts)))::DATE AS week_start, count(*) AS results,
        count(*) FILTER (status = 'pass') AS passes, count(*) FILTER (status = 'fail') AS fails,
        count(*) FILTER (status = 'error') AS errors, avg((status = 'pass')::INTEGER) AS pass_rate,
        avg(failing_rows) AS mean_failing_rows
    FROM dq_history GROUP BY 1, 2
)
SELECT w.*, p.mean_failing_rows AS previous_mean_failing_rows
FROM weeks w LEFT JOIN weeks p ON p.check_name = w.check_name AND p.week_start + 7 = w.week_start
