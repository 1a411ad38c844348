SELECT *, (SELECT count(*) FROM fx_payloads WHERE fetched_at > last_good_at AND fetched_at < next_good_at)
    AS failed_fetches
FROM (
    SELECT fetched_at AS last_good_at, lead(fetched_at) OVER (ORDER BY fetched_at) AS next_good_at
    FROM (SELECT DISTINCT fetched_at FROM feed_flatten)
)
WHERE epoch_us(next_good_at) - epoch_us(last_good_at) > 96 * 3600 * 1000000::BIGINT
