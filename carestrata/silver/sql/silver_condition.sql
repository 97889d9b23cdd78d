SELECT resource_id AS condition_id, link_target(r->>'$.subject.reference') AS patient_id,
       link_target(r->>'$.encounter.reference') AS encounter_id,
       r->>'$.clinicalStatus.coding[0].code' AS clinical_status,
       r->>'$.verificationStatus.coding[0].code' AS verification_status,
       r->>'$.code.coding[0].system' AS code_system, r->>'$.code.coding[0].code' AS code,
       r->>'$.code.text' AS code_text, iso_time(r->>'$.onsetDateTime') AS onset_at,
       iso_time(r->>'$.abatementDateTime') AS abatement_at, iso_time(r->>'$.recordedDate') AS recorded_at, file_name
FROM patient_record WHERE resource_type = 'Condition'
