WITH pairs(defect, check_name) AS (
    VALUES ('client_duplicate_id', 'client_id_unique'), ('client_email_null', 'client_email_present'),
        ('client_postal_invalid', 'client_postal_code_valid'), ('client_dob_future', 'client_dob_not_future'),
        ('holding_orphan_client', 'holding_client_fk'), ('holding_currency_mismatch', 'holding_currency_consistent'),
        ('holding_negative_quantity', 'holding_quantity_positive')
),
listed AS (SELECT DISTINCT defect, defect_key AS id FROM defect_manifest WHERE id IS NOT NULL),
seen AS (SELECT DISTINCT defect, failing_key AS id
    FROM standard_failures JOIN pairs USING (check_name) WHERE id IS NOT NULL)
SELECT *,
    (SELECT count(*) FROM (FROM listed INTERSECT FROM seen) k WHERE k.defect = p.defect) AS caught,
    (SELECT count(*) FROM (FROM listed EXCEPT FROM seen) k WHERE k.defect = p.defect) AS missed,
    (SELECT count(*) FROM (FROM seen EXCEPT FROM listed) k WHERE k.defect = p.defect) AS unexpected
FROM pairs p
