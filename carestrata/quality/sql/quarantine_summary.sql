SELECT rule_id, resource_type, field, reason, count(*) AS issues, count(DISTINCT file_name) AS files
FROM quarantine GROUP BY ALL
