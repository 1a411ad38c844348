SELECT day AS rate_date, usd_cad, day > r.rate_date AS is_carried_forward, payload_id
FROM (
    SELECT first_day + unnest(range(last_day - first_day + 8))::INTEGER AS day
    FROM (SELECT min(rate_date) AS first_day, max(rate_date) AS last_day FROM latest_feed_rates)
) ASOF JOIN latest_feed_rates r ON day >= r.rate_date
