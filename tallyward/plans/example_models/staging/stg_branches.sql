-- One branch per advisor, so that joining to it multiplies nothing.
SELECT advisor_id, min(nullif(upper(branch), '')) AS branch
FROM dim_advisor
WHERE advisor_id IS NOT NULL
GROUP BY advisor_id
