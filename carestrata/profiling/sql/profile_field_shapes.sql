SELECT *, count(DISTINCT nullif(shape, 'null')) OVER (PARTITION BY field, resource_type) > 1 AS conflict_in_type,
       count(DISTINCT nullif(shape, 'null')) OVER (PARTITION BY field) > 1 AS conflict_overall
FROM (
    SELECT field, resource_type,
           CASE json_kind WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list' WHEN 'VARCHAR' THEN 'text'
                          WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS shape,
           count(*) AS records
    FROM top_level_member GROUP BY ALL
)
