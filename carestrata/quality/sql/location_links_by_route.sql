SELECT resource_type, count(*) AS links, count(*) FILTER (route = 'identifier') AS by_identifier,
       count(*) FILTER (route IN ('kind', 'id')) AS by_id, count(*) FILTER (route = 'kind') AS kind_of_place,
       count(*) FILTER (route IS NULL) AS not_found, count(DISTINCT asked) FILTER (route IS NULL) AS unknown_keys
FROM (
    SELECT *, CASE WHEN asked IN (SELECT link_key FROM silver_location) THEN 'identifier'
                   WHEN asked IN (SELECT location_id FROM silver_location WHERE mode = 'kind') THEN 'kind'
                   WHEN asked IN (SELECT location_id FROM silver_location) THEN 'id' END AS route
    FROM (SELECT resource_type, link_key(link) AS asked FROM nested_link WHERE prefix(link, 'Location?identifier='))
)
GROUP BY ALL
