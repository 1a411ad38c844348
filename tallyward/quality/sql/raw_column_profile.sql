SELECT table_name, column_name, count(cell) AS row_count, count(cell) - count(value) AS null_count,
    count(*) FILTER (core = '') AS blank_count, count(*) FILTER (core NOT IN ('', value)) AS padded_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length
FROM raw_columns
LEFT JOIN (SELECT *, true AS cell, TRIMMED(value) AS core FROM raw_cells) USING (table_name, column_name)
GROUP BY 1, 2
