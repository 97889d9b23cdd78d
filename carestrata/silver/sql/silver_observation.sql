SELECT resource_id AS observation_id, link_target(r->>'$.subject.reference') AS patient_id,
       link_target(r->>'$.encounter.reference') AS encounter_id, r->>'$.status' AS status,
       r->>'$.category[0].coding[0].code' AS category, r->>'$.code.coding[0].system' AS code_system,
       r->>'$.code.coding[0].code' AS code, r->>'$.code.text' AS code_text,
       iso_time(r->>'$.effectiveDateTime') AS effective_at,
       CASE WHEN json_type(r, '$.valueQuantity') <> 'NULL' THEN 'quantity'
            WHEN json_type(r, '$.component') <> 'NULL' THEN 'component'
            WHEN json_type(r, '$.valueCodeableConcept') <> 'NULL' THEN 'code'
            WHEN json_type(r, '$.valueString') <> 'NULL' THEN 'text' END AS value_type,
       as_number(r->>'$.valueQuantity.value') AS value_num, r->>'$.valueQuantity.unit' AS unit,
       r->>'$.valueCodeableConcept.coding[0].code' AS value_code,
       r->>'$.valueCodeableConcept.text' AS value_code_text, r->>'$.valueString' AS value_text,
       if(json_type(r, '$.component') = 'ARRAY', json_array_length(r, '$.component'), NULL)::INTEGER AS component_count,
       file_name
FROM patient_record WHERE resource_type = 'Observation'
