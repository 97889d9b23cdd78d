SELECT 'Q4' AS rule_id, resource_type, resource_id,
       if(resource_type = 'Patient', resource_id, link_target(r->>'$.subject.reference')) AS patient_id,
       problem[1] AS field, NULL::VARCHAR AS original_value, problem[2] AS reason, file_name
FROM (
    SELECT *, CASE
        WHEN resource_type = 'Patient' AND iso_time(r->>'$.birthDate') IS NULL
        THEN ['birth_date', 'Birth date missing or not a valid date']
        WHEN resource_type = 'Encounter' AND iso_time(r->>'$.period.start') IS NULL
        THEN ['start_at', 'Visit start missing or not a valid timestamp']
        WHEN resource_type = 'Observation' AND coalesce(r->>'$.valueQuantity', r->>'$.component',
                                                        r->>'$.valueCodeableConcept', r->>'$.valueString') IS NULL
        THEN ['value', 'Observation has none of the four known value shapes'] END AS problem
    FROM patient_record
)
WHERE problem IS NOT NULL
