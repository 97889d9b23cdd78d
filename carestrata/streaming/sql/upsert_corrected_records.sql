SELECT resource_type, resource_id, file_name, entry_index, loaded_at, first_loaded_at,
       sha256(resource) AS resource_sha256
FROM latest_record
JOIN (SELECT resource_type, resource_id, min(loaded_at) AS first_loaded_at FROM patient_record GROUP BY ALL)
USING (resource_type, resource_id)
