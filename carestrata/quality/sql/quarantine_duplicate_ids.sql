SELECT resource_type, resource_id, count(*) AS copies, count(DISTINCT file_name) AS files,
       count(DISTINCT [resource]) AS versions, min(file_name) AS first_file,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM any_record GROUP BY ALL HAVING copies > 1
