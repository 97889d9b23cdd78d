SELECT resource_id AS medication_request_id, link_target(r->>'$.subject.reference') AS patient_id,
       link_target(r->>'$.encounter.reference') AS encounter_id, r->>'$.status' AS status, r->>'$.intent' AS intent,
       r->>'$.medicationCodeableConcept.coding[0].system' AS code_system,
       r->>'$.medicationCodeableConcept.coding[0].code' AS rx_code,
       r->>'$.medicationCodeableConcept.text' AS rx_text,
       r->>'$.medicationReference.reference' AS medication_link, iso_time(r->>'$.authoredOn') AS authored_at,
       r->>'$.requester.reference' AS requester_link, link_key(requester_link) AS requester_npi, file_name
FROM patient_record WHERE resource_type = 'MedicationRequest'
