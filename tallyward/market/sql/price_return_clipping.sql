WITH RECURSIVE clipped AS (
    SELECT ticker, count(*) AS return_count, 0 AS rounds, list(log_return) AS kept
    FROM daily_returns GROUP BY 1 HAVING count(*) > 1
    UNION ALL
    SELECT ticker, return_count, rounds + 1, inside
    FROM (
        SELECT *, list_filter(kept, lambda r: abs(r - mean) <= 4 * deviation) AS inside
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM clipped)
    )
    WHERE deviation >= 0.000001 AND len(inside) < len(kept)
)
SELECT ticker, return_count, len(kept) AS kept_count, rounds, list_stddev_samp(kept) AS volatility,
    list_avg(kept) - 4 * volatility AS lower_bound, list_avg(kept) + 4 * volatility AS upper_bound
FROM clipped
QUALIFY rounds = max(rounds) OVER (PARTITION BY ticker)
