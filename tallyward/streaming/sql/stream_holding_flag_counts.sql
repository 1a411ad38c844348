SELECT as_of_date, count(*) AS holdings, count(*) FILTER (currency_mismatch) AS currency_mismatches,
    count(*) FILTER (negative_quantity) AS negative_quantities, count(*) FILTER (orphan) AS orphans,
    count(*) FILTER (currency_mismatch OR negative_quantity OR orphan) AS failing_holdings
FROM (SELECT *, NOT EXISTS (SELECT 1 FROM dim_client c WHERE c.client_id = h.client_id) AS orphan FROM stg_holdings h)
GROUP BY 1
