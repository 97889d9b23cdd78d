SELECT file_name, delivery,
       CASE WHEN NOT is_json THEN 'not_json'
            WHEN coalesce(bundle_resource_type, '') <> 'Bundle' THEN 'not_a_bundle'
            WHEN bundle_type = 'transaction' AND people <> 1 THEN 'not_one_patient' END AS problem,
       file_size, coalesce(n, 0) AS records, coalesce(people, 0) AS patients
FROM parsed_file
LEFT JOIN (
    SELECT file_name, count(*) AS n, count(*) FILTER (resource_type = 'Patient') AS people FROM file_record GROUP BY ALL
) USING (file_name)
WHERE problem IS NOT NULL
