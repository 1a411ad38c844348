SELECT *
FROM (SELECT PARSED_DATE(rate_date) AS rate_date, PARSED_NUMBER(usd_cad) AS usd_cad FROM raw_fx_usdcad)
WHERE rate_date IS NOT NULL AND usd_cad IS NOT NULL
