WITH candidates AS (
    SELECT v.file_name, v.entry_index, v.resource_id AS encounter_id,
           v.r->>'$.serviceProvider.reference' AS organization_link, v.loaded_at AS arrived_at,
           o.loaded_at AS candidate_at, o.resource_id AS candidate_id
    FROM distinct_record AS v
    LEFT JOIN reference_record AS o
           ON o.resource_type = 'Organization'
          AND (o.r->>'$.identifier[0].value') = link_key(v.r->>'$.serviceProvider.reference')
    WHERE v.resource_type = 'Encounter' AND organization_link IS NOT NULL
)
SELECT file_name, entry_index, encounter_id, organization_link, arrived_at,
       if(count(candidate_at) = 0, 'quarantined', 'resolved') AS state, min(candidate_at) AS resolved_at,
       first(candidate_id ORDER BY candidate_at, candidate_id) AS organization_id
FROM candidates GROUP BY ALL HAVING count(*) FILTER (candidate_at <= arrived_at) = 0
