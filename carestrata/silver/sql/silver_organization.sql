SELECT resource_id AS organization_id, r->>'$.identifier[0].value' AS link_key, r->>'$.name' AS name,
       r->>'$.type[0].coding[0].code' AS type_code, r->>'$.type[0].text' AS type_text,
       r->>'$.address[0].city' AS city, r->>'$.address[0].state' AS state, file_name
FROM reference_record WHERE resource_type = 'Organization'
