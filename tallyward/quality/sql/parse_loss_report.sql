WITH counted AS (
    SELECT table_name, column_name, value, count(*) AS n, TRIMMED(value) <> '' AS is_present, is_present AND CASE
        WHEN column_name = 'quantity' THEN try_cast(round(PARSED_NUMBER(value)) AS INTEGER) IS NULL
        WHEN column_name LIKE '%date%' THEN PARSED_DATE(value) IS NULL
        ELSE PARSED_NUMBER(value) IS NULL END AS is_lost
    FROM raw_columns LEFT JOIN raw_cells USING (table_name, column_name)
    WHERE column_name LIKE '%date%' OR column_name IN ('quantity', 'book_value', 'close_price', 'usd_cad')
    GROUP BY 1, 2, 3
)
SELECT table_name, column_name, coalesce(sum(n) FILTER (is_present), 0)::BIGINT AS present,
    coalesce(sum(n) FILTER (is_lost), 0)::BIGINT AS lost,
    first(value ORDER BY n DESC, value) FILTER (is_lost) AS commonest_lost,
    coalesce(max(n) FILTER (is_lost), 0) AS commonest_count
FROM counted
GROUP BY 1, 2
