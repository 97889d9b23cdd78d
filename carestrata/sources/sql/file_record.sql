SELECT file_name, delivery, bundle_type, (place - 1)::INTEGER AS entry_index,
       entry->>'$.fullUrl' AS full_url,
       entry->>'$.resource.resourceType' AS resource_type,
       entry->>'$.resource.id' AS resource_id,
       CASE WHEN json_type(entry, '$.resource') <> 'NULL' THEN json_extract(entry, '$.resource') END AS r
FROM (
    SELECT file_name, delivery, bundle_type, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM parsed_file
)
