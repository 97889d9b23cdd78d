SELECT nullif(route, 'lost') AS location_match, count(*) AS visits
FROM routed_link WHERE resource_type = 'Encounter' AND field = 'location' AND file_name IS NOT NULL GROUP BY ALL
