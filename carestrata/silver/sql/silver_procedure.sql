SELECT resource_id AS procedure_id, link_target(r->>'$.subject.reference') AS patient_id,
       link_target(r->>'$.encounter.reference') AS encounter_id, r->>'$.status' AS status,
       r->>'$.code.coding[0].system' AS code_system, r->>'$.code.coding[0].code' AS code,
       r->>'$.code.text' AS code_text, iso_time(r->>'$.performedPeriod.start') AS performed_start,
       iso_time(r->>'$.performedPeriod.end') AS performed_end, r->>'$.location.reference' AS location_link, file_name
FROM patient_record WHERE resource_type = 'Procedure'
