SELECT *, (SELECT count(*) FROM routed_link WHERE sought = shared.resource_type AND link_key(link) = shared.link_key)
          AS links
FROM (
    SELECT resource_type, link_key, route, count(*) AS holders, count(DISTINCT resource_id) AS ids,
           max(file_name) AS last_file
    FROM offered_key GROUP BY ALL HAVING holders > 1
) AS shared
