SELECT resource_type, coding->>'$.system' AS system, coding->>'$.code' AS code, coding->>'$.display' AS display
FROM (
    SELECT resource_type, unnest(json_extract(r, '$.code.coding[*]') || json_extract(r, '$.vaccineCode.coding[*]')
                                 || json_extract(r, '$.medicationCodeableConcept.coding[*]')) AS coding
    FROM patient_record
)
