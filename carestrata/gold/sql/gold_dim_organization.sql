SELECT resource_id AS organization_id, r->>'$.name' AS organization, r->>'$.type[0].text' AS organization_type,
       r->>'$.address[0].city' AS city
FROM reference_record WHERE resource_type = 'Organization'
