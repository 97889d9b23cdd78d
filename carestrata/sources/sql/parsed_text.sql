-- The text of every bundle file (`changed` is false) and of every later change, parsed.
SELECT file_name, changed, strlen(content) AS file_size, sha256(content) AS text_sha256,
       bundle IS NOT NULL AS is_json,
       bundle->>'$.resourceType' AS bundle_resource_type,
       bundle->>'$.type' AS bundle_type,
       CASE WHEN json_type(bundle, '$.entry') = 'ARRAY' THEN json_extract(bundle, '$.entry[*]') END AS entries,
       len(entries)::INTEGER AS record_count
FROM (
    SELECT file_name, content, false AS changed, strict_json(content) AS bundle FROM bundle_files
    UNION ALL
    SELECT file_name, content, true, strict_json(content) FROM landing_changes WHERE content IS NOT NULL
)
