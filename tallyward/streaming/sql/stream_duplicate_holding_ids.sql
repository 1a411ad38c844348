SELECT holding_id, sum(n)::BIGINT AS arrivals, count(*) AS versions, count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS n FROM holdings_typed WHERE holding_id IS NOT NULL GROUP BY ALL)
GROUP BY 1
HAVING sum(n) > 1
