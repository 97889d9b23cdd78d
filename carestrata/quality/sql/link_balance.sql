SELECT resource_type, field, count(file_name) AS records, count(link) AS links,
       count(*) FILTER (route = 'identifier') AS by_identifier, count(*) FILTER (route = 'id') AS by_id,
       count(*) FILTER (route = 'lost') AS not_found
FROM routed_link GROUP BY ALL
