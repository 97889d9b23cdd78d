SELECT file_name, entry_index, resource_type, resource_id, patient AS patient_id, visit AS encounter_id,
       r->>status_path AS status, r->>subject_path AS subject_text, iso_time(r->>time_path) AS occurred_at
FROM distinct_record
JOIN (VALUES
    ('CarePlan', '$.status', '$.category[0].text', '$.period.start'),
    ('CareTeam', '$.status', NULL, '$.period.start'),
    ('AllergyIntolerance', '$.clinicalStatus.coding[0].code', '$.code.text', '$.recordedDate'),
    ('Device', '$.status', '$.type.text', '$.manufactureDate'),
    ('SupplyDelivery', '$.status', '$.suppliedItem.itemCodeableConcept.text', '$.occurrenceDateTime'),
    ('ImagingStudy', '$.status', '$.procedureCode[0].text', '$.started'),
    ('MedicationAdministration', '$.status', '$.medicationCodeableConcept.text', '$.effectiveDateTime')
) AS paths(resource_type, status_path, subject_path, time_path) USING (resource_type)
