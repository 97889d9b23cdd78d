SELECT resource_id AS location_id, r->>'$.identifier[0].value' AS link_key, r->>'$.mode' AS mode,
       r->>'$.physicalType.coding[0].display' AS physical_type,
       coalesce(r->>'$.name', r->>'$.description') AS name,
       r->>'$.address.city' AS city, r->>'$.address.state' AS state, r->>'$.address.postalCode' AS postal_code,
       as_number(r->>'$.position.latitude') AS latitude, as_number(r->>'$.position.longitude') AS longitude,
       r->>'$.managingOrganization.identifier.value' AS organization_link_key, file_name
FROM reference_record WHERE resource_type = 'Location'
