SELECT run_id, run_ts, count(*) AS results, count(*) FILTER (status = 'pass') AS passed,
    count(*) FILTER (status = 'fail' AND severity = 'critical') AS critical,
    count(*) FILTER (status = 'fail' AND severity = 'warning') AS warning,
    0::BIGINT AS unclassified, bool_or(status = 'fail' AND severity = 'critical') AS run_failed
FROM dq_report
GROUP BY run_id, run_ts
