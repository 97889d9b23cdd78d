-- Every checked link field of every record, with the route by which it finds its target, if any.
WITH fields(resource_type, field, path, sought) AS (VALUES
    ('Encounter', 'practitioner', '$.participant[0].individual.reference', 'Practitioner'),
    ('Encounter', 'organization', '$.serviceProvider.reference', 'Organization'),
    ('Encounter', 'location', '$.location[0].location.reference', 'Location'),
    ('Procedure', 'location', '$.location.reference', 'Location'),
    ('Immunization', 'location', '$.location.reference', 'Location'),
    ('MedicationRequest', 'requester', '$.requester.reference', 'Practitioner'),
    ('Claim', 'provider', '$.provider.reference', 'Organization')
), linking AS (
    SELECT resource_type, field, sought, resource_id, file_name, r->>path AS link,
           if(resource_type IN ('Immunization', 'Claim'),
              link_target(r->>'$.patient.reference'), link_target(r->>'$.subject.reference')) AS patient_id
    FROM fields LEFT JOIN patient_record USING (resource_type)
)
SELECT *, CASE
    WHEN EXISTS (SELECT 1 FROM reference_record AS t
                 WHERE t.resource_type = sought AND (t.r->>'$.identifier[0].value') = link_key(link)) THEN 'identifier'
    WHEN sought = 'Location' AND link_key(link) IN (SELECT location_id FROM silver_location) THEN 'id'
    WHEN link IS NOT NULL THEN 'lost' END AS route
FROM linking
