SELECT CASE grouping(branch, advisor_id) WHEN 0 THEN 'advisor' WHEN 1 THEN 'branch' ELSE 'firm' END AS level,
    branch, advisor_id, count(*) AS clients, coalesce(sum(holdings), 0)::BIGINT AS holdings,
    coalesce(sum(aum_cad), 0) AS aum_cad
FROM (
    SELECT *, (SELECT min(branch) FROM dim_advisor a WHERE a.advisor_id = c.advisor_id AND branch <> '') AS branch
    FROM client_aum c
    WHERE is_latest
)
GROUP BY ROLLUP (branch, advisor_id)
