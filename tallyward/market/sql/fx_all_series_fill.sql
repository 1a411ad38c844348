WITH quotes AS (
    SELECT *, entry ->> ('$."' || series || '".v') AS quote
    FROM (SELECT *, unnest(json_keys(entry)) AS series FROM feed_entries)
    WHERE series <> 'd'
),
published AS (
    SELECT series, day, last(rate ORDER BY fetched_at, payload_id, entry_no) AS rate
    FROM (SELECT *, PARSED_DATE(rate_date) AS day, PARSED_NUMBER(quote) AS rate FROM quotes)
    WHERE day IS NOT NULL AND rate IS NOT NULL
    GROUP BY 1, 2
),
days AS (
    SELECT series, first_day + unnest(range(last_day - first_day + 8))::INTEGER AS rate_date
    FROM (SELECT series, min(day) AS first_day, max(day) AS last_day FROM published GROUP BY 1)
)
SELECT d.series, rate_date, rate, rate_date > day AS is_carried_forward
FROM days d ASOF JOIN published p ON d.series = p.series AND rate_date >= day
