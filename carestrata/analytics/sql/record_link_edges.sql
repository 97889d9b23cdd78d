WITH targets AS (
    SELECT file_name, full_url AS link, arg_max_null(resource_type, load_order) AS target_type, true AS hit
    FROM distinct_record GROUP BY file_name, full_url
)
SELECT DISTINCT file_name, entry_index, path, resource_type AS source_type, link,
       hit IS NOT NULL AS resolved, target_type
FROM nested_link LEFT JOIN targets USING (file_name, link)
