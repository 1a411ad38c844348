SELECT TRIMMED(advisor_id) AS advisor_id, TRIMMED(advisor_name) AS advisor_name, TRIMMED(branch) AS branch
FROM raw_advisors
