WITH types AS (
    SELECT unnest(['DiagnosticReport', 'ExplanationOfBenefit', 'DocumentReference', 'CarePlan', 'CareTeam',
                   'AllergyIntolerance', 'Device', 'SupplyDelivery', 'ImagingStudy', 'Medication',
                   'MedicationAdministration', 'Provenance', 'PractitionerRole']) AS resource_type
), chosen AS (
    SELECT * FROM any_record SEMI JOIN types USING (resource_type)
    WHERE is_reference = (resource_type = 'PractitionerRole')
    QUALIFY row_number() OVER (PARTITION BY is_reference, file_name, entry_index) = 1
), mentions AS (
    SELECT resource_type, is_reference, file_name, node.atom->>'$' AS link
    FROM chosen, json_tree(r) AS node WHERE node.key = 'reference' AND node.type = 'VARCHAR'
), routed AS (
    SELECT m.resource_type, route, starts_with(link, 'urn:uuid:') AS is_inside, known.full_url IS NULL AS is_unknown,
           regexp_matches(link, '^(Practitioner|Organization|Location)[?/]') AS is_search
    FROM mentions AS m
    LEFT JOIN (SELECT DISTINCT is_reference, file_name, full_url FROM any_record) AS known
           ON known.is_reference = m.is_reference AND known.file_name = m.file_name AND known.full_url = link
    LEFT JOIN reference_target AS t ON t.sought = regexp_extract(link, '^(\w+)[?/]', 1) AND t.link_key = link_key(link)
)
SELECT resource_type, coalesce(any_value(n), 0) AS records, records AS typed_records,
       count(*) FILTER (is_inside) AS inside_links, count(*) FILTER (is_inside AND is_unknown) AS inside_quarantined,
       count(*) FILTER (is_search) AS reference_links, count(*) FILTER (route = 'identifier') AS by_identifier,
       count(*) FILTER (route = 'id') AS by_id, count(*) FILTER (is_search AND route IS NULL) AS reference_quarantined
FROM types
LEFT JOIN (SELECT resource_type, count(*) AS n FROM chosen GROUP BY ALL) USING (resource_type)
LEFT JOIN routed USING (resource_type)
GROUP BY resource_type
