SELECT resource_id AS observation_id, link_target(r->>'$.subject.reference') AS patient_id,
       (place - 1)::INTEGER AS component_index, piece->>'$.code.coding[0].code' AS code,
       piece->>'$.code.text' AS code_text, as_number(piece->>'$.valueQuantity.value') AS value_num,
       piece->>'$.valueQuantity.unit' AS unit, piece->>'$.valueCodeableConcept.coding[0].code' AS value_code,
       piece->>'$.valueString' AS value_text, iso_time(r->>'$.effectiveDateTime') AS effective_at
FROM (
    SELECT resource_id, r, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, json_extract(r, '$.component[*]') AS pieces FROM patient_record)
    WHERE resource_type = 'Observation'
)
