SELECT file_name, entry_index, bundle_type, full_url, resource_type, resource_id,
       max(resource_id) FILTER (resource_type = 'Patient') OVER (PARTITION BY file_name) AS patient_id,
       r::VARCHAR AS resource
FROM file_record
