SELECT 'raw_advisors' AS table_name, column_name FROM (DESCRIBE raw_advisors)
UNION ALL SELECT 'raw_clients', column_name FROM (DESCRIBE raw_clients)
UNION ALL SELECT 'raw_fx_usdcad', column_name FROM (DESCRIBE raw_fx_usdcad)
UNION ALL SELECT 'raw_holdings', column_name FROM (DESCRIBE raw_holdings)
UNION ALL SELECT 'raw_prices', column_name FROM (DESCRIBE raw_prices)
