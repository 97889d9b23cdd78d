WITH asked AS (
    SELECT node.atom->>'$' AS link FROM any_record, json_tree(r) AS node
    WHERE node.key = 'reference' AND node.type = 'VARCHAR'
), offered AS (
    SELECT DISTINCT resource_type || '?identifier=' || (id->>'$.system') || '|' || (id->>'$.value') AS link, 1 AS hit
    FROM (SELECT resource_type, unnest(json_extract(r, '$.identifier[*]')) AS id FROM reference_record)
)
SELECT regexp_extract(link, '(?s)^(Practitioner|Organization|Location)\?identifier=.', 1) AS target_type,
       count(*) AS links, count(hit) AS found, links - found AS not_found,
       count(DISTINCT link) AS distinct_targets_asked
FROM asked LEFT JOIN offered USING (link)
WHERE target_type <> '' GROUP BY target_type
