SELECT file_name, entry_index, full_url, resource_type,
       regexp_replace(node.fullkey, '^\$\.?', '') AS path, node.atom->>'$' AS link
FROM patient_record, json_tree(r) AS node
WHERE node.key = 'reference' AND node.type = 'VARCHAR'
