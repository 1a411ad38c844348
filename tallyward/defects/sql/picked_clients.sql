SELECT c.*, picks
FROM raw_clients c
LEFT JOIN (SELECT defect_key, map(list(defect), list(pick_no)) AS picks FROM export_seeded_defects GROUP BY 1)
    ON defect_key = TRIMMED(client_id)
