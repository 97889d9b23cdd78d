WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT file_name, full_url AS node, list(DISTINCT resource_type) AS types
    FROM patient_record WHERE full_url IS NOT NULL GROUP BY ALL
), arrows AS MATERIALIZED (
    SELECT DISTINCT l.file_name, l.full_url AS node, link
    FROM nested_link AS l JOIN nodes AS n ON n.file_name = l.file_name AND n.node = link
), walk(file_name, full_url, node, hops) USING KEY (file_name, full_url, node) AS (
    SELECT file_name, node, node, 0 FROM nodes WHERE list_contains(types, 'ExplanationOfBenefit')
    UNION ALL
    SELECT DISTINCT w.file_name, w.full_url, link, w.hops + 1
    FROM walk AS w JOIN arrows USING (file_name, node)
    ANTI JOIN recurring.walk AS seen ON seen.file_name = w.file_name AND seen.full_url = w.full_url AND seen.node = link
)
SELECT file_name, full_url, count(*) - 1 AS reachable, max(hops) AS max_hops,
       count(*) FILTER (hops > 0 AND list_contains(types, 'Encounter')) AS visits,
       count(*) FILTER (hops > 0 AND list_contains(types, 'Condition')) AS conditions
FROM walk JOIN nodes USING (file_name, node) GROUP BY ALL
