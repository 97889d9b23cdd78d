SELECT resource_id AS encounter_id, link_target(r->>'$.subject.reference') AS patient_id,
       r->>'$.status' AS status, r->>'$.class.code' AS class_code,
       r->>'$.type[0].coding[0].code' AS type_code, r->>'$.type[0].text' AS type_text,
       iso_time(r->>'$.period.start') AS start_at, iso_time(r->>'$.period.end') AS end_at,
       r->>'$.reasonCode[0].coding[0].code' AS reason_code, r->>'$.reasonCode[0].coding[0].display' AS reason_text,
       r->>'$.participant[0].individual.reference' AS practitioner_link,
       r->>'$.serviceProvider.reference' AS organization_link,
       r->>'$.location[0].location.reference' AS location_link, file_name
FROM patient_record WHERE resource_type = 'Encounter'
