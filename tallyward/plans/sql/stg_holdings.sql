SELECT *, coalesce(currency <> expected_currency, true) AS currency_mismatch,
    coalesce(quantity < 0, false) AS negative_quantity
FROM (SELECT *, if(ends_with(ticker, '.TO'), 'CAD', 'USD') AS expected_currency FROM holdings_typed)
