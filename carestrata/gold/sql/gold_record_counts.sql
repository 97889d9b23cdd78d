SELECT resource_type, sum(n)::BIGINT AS records, count(*) AS files
FROM (SELECT resource_type, file_name, count(*) AS n FROM any_record GROUP BY ALL)
GROUP BY ALL
