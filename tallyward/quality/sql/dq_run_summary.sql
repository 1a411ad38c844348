SELECT run_id, min(run_ts) AS run_ts, count(*) AS results, count(*) FILTER (outcome = 'passed') AS passed,
    count(*) FILTER (outcome = 'critical') AS critical, count(*) FILTER (outcome = 'warning') AS warning,
    count(*) FILTER (outcome = 'other') AS unclassified, bool_or(outcome = 'critical') AS run_failed
FROM (
    SELECT *, CASE WHEN status NOT IN ('fail', 'error') THEN 'passed'
        WHEN severity IN ('critical', 'warning') THEN severity ELSE 'other' END AS outcome
    FROM dq_history
)
GROUP BY run_id
