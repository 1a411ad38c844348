SELECT h.*, picks, try_cast(round(PARSED_NUMBER(quantity)) AS INTEGER)::BIGINT AS shares
FROM raw_holdings h
LEFT JOIN (SELECT defect_key, map(list(defect), list(pick_no)) AS picks FROM export_seeded_defects GROUP BY 1)
    ON defect_key = TRIMMED(holding_id)
