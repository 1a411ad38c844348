SELECT config_file, check_name, problem, count(*) AS entries
FROM (
    SELECT config_file, check_name, unnest([
        if(coalesce(TRIMMED(check_name), '') = '', 'missing_name', NULL),
        if(coalesce(TRIMMED(description), '') = '', 'missing_description', NULL),
        if(coalesce(TRIMMED(check_sql), '') = '', 'missing_query', NULL),
        if(severity IN ('critical', 'warning'), NULL, 'bad_severity'),
        if(TRIMMED(check_name) <> '' AND namesakes > 1, 'duplicate_name', NULL)
    ]) AS problem
    FROM (SELECT *, count(*) OVER (PARTITION BY config_file, check_name) AS namesakes FROM check_configs)
)
WHERE problem IS NOT NULL
GROUP BY ALL
