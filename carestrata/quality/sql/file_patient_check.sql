SELECT file_name, patient_id, count(*) AS records, count(*) FILTER (resource_type = 'Patient') AS patient_records,
       count(patient) AS linked_records, count(patient) - count(*) FILTER (patient = patient_id) AS foreign_records,
       patient_records = 1 AND foreign_records = 0 AS sound
FROM (
    SELECT *, max(resource_id) FILTER (resource_type = 'Patient') OVER (PARTITION BY file_name) AS patient_id
    FROM distinct_record
)
GROUP BY file_name, patient_id
