SELECT nullif(UPPER_CASED(province), '') AS province, CASE
        WHEN date_of_birth IS NULL OR date_of_birth = DATE '1900-01-01' OR date_of_birth > DATE '2026-09-18'
            THEN 'unknown'
        WHEN date_of_birth > DATE '2008-09-18' THEN 'under_18'
        WHEN date_of_birth > DATE '1986-09-18' THEN '18_to_39'
        WHEN date_of_birth > DATE '1961-09-18' THEN '40_to_64'
        ELSE '65_plus' END AS age_band,
    count(*) AS clients, count(a.client_id) AS invested_clients, coalesce(sum(aum_cad), 0) AS aum_cad
FROM dim_client c LEFT JOIN client_aum a ON a.client_id = c.client_id AND is_latest
WHERE c.client_id IS NOT NULL
GROUP BY 1, 2
