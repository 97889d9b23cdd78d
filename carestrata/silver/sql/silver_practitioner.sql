SELECT resource_id AS practitioner_id,
       r->>'$.identifier[0].value' AS npi, r->>'$.identifier[0].system' AS npi_system,
       concat_ws(' ', r->>'$.name[0].prefix[0]', r->>'$.name[0].given[0]', r->>'$.name[0].family') AS display_name,
       r->>'$.gender' AS gender, r->>'$.address[0].city' AS city, r->>'$.address[0].state' AS state, file_name
FROM reference_record WHERE resource_type = 'Practitioner'
