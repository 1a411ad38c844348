SELECT defect, count(*) AS entries, count(DISTINCT defect_key) AS distinct_keys,
    (sum(count(*)) OVER ())::BIGINT AS total_entries, count(*) OVER () AS defect_kinds
FROM defect_manifest
GROUP BY defect
