SELECT *, stated_cad - corrected_cad AS overstated_cad
FROM (
    SELECT as_of_date, currency, count(*) AS holdings, sum(market_value_cad) AS stated_cad,
        sum(market_value_local * if(currency = 'CAD', usd_cad, 1)) AS corrected_cad
    FROM fct_holding
    WHERE currency_mismatch AND currency IN ('CAD', 'USD') AND isfinite(market_value_local) AND isfinite(usd_cad)
    GROUP BY 1, 2
)
