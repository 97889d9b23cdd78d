WITH held AS (
    SELECT *, min({'delivery': delivery, 'name': file_name}) OVER (PARTITION BY resource_type, resource_id) AS earliest
    FROM (SELECT DISTINCT file_name, delivery, resource_type, resource_id FROM file_record)
    WHERE resource_type IS NOT NULL AND resource_id IS NOT NULL
), texts AS (
    SELECT file_name, row_number() OVER (PARTITION BY content ORDER BY delivery, file_name) > 1 AS same_content
    FROM bundle_files
)
SELECT file_name, delivery, count(*) AS records, count(*) FILTER (earliest.name <> file_name) AS repeated_records,
       min(earliest).name AS first_seen_in, same_content
FROM held JOIN texts USING (file_name) GROUP BY ALL HAVING repeated_records > 0
