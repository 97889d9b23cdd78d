-- Each reference row once for each key that finds it.
SELECT *, 'identifier' AS route, r->>'$.identifier[0].value' AS link_key
FROM reference_record WHERE resource_type IN ('Practitioner', 'Organization', 'Location') AND link_key IS NOT NULL
UNION ALL
SELECT *, 'id', resource_id FROM reference_record WHERE resource_type = 'Location' AND resource_id IS NOT NULL
