SELECT encounter_id, count(*) FILTER (resource_type = 'Encounter') AS encounters,
       count(DISTINCT resource_id) FILTER (resource_type = 'DocumentReference') AS notes,
       count(DISTINCT resource_id) FILTER (resource_type = 'ExplanationOfBenefit') AS statements
FROM (
    SELECT *, CASE resource_type
        WHEN 'Encounter' THEN resource_id
        WHEN 'DocumentReference' THEN link_target(r->>'$.context.encounter[0].reference')
        WHEN 'ExplanationOfBenefit' THEN link_target(r->>'$.item[0].encounter[0].reference') END AS encounter_id
    FROM patient_record
)
WHERE encounter_id IS NOT NULL
GROUP BY ALL HAVING NOT (encounters > 0 AND notes = 1 AND statements = 1)
