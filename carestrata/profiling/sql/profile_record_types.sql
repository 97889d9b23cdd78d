SELECT resource_type, sum(n)::BIGINT AS total, count(*) AS files_with,
       min(n) AS per_file_min, median(n) AS per_file_median, max(n) AS per_file_max
FROM (SELECT resource_type, file_name, count(*) AS n FROM any_record GROUP BY ALL)
GROUP BY ALL
