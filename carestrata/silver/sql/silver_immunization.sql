SELECT resource_id AS immunization_id, link_target(r->>'$.patient.reference') AS patient_id,
       link_target(r->>'$.encounter.reference') AS encounter_id, r->>'$.status' AS status,
       r->>'$.vaccineCode.coding[0].system' AS code_system, r->>'$.vaccineCode.coding[0].code' AS vaccine_code,
       r->>'$.vaccineCode.text' AS vaccine_text, iso_time(r->>'$.occurrenceDateTime') AS occurred_at,
       r->>'$.location.reference' AS location_link, file_name
FROM patient_record WHERE resource_type = 'Immunization'
