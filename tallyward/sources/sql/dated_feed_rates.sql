SELECT * FROM (SELECT * REPLACE (PARSED_DATE(rate_date) AS rate_date) FROM feed_flatten) WHERE rate_date IS NOT NULL
