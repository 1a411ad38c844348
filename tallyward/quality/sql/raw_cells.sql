SELECT 'raw_advisors' AS table_name, * FROM raw_advisors UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_clients', * FROM raw_clients UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_fx_usdcad', * FROM raw_fx_usdcad UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_holdings', * FROM raw_holdings UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_prices', * FROM raw_prices UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
