SELECT advisor_id,
    row_number() OVER (PARTITION BY advisor_id ORDER BY round(aum_cad, 2) DESC, client_id)::INTEGER AS client_rank,
    client_id, as_of_date, aum_cad, aum_cad / sum(aum_cad) OVER (PARTITION BY advisor_id) AS advisor_share
FROM client_aum
WHERE is_latest AND advisor_id IS NOT NULL AND round(aum_cad, 2) > 0
QUALIFY client_rank <= 5
