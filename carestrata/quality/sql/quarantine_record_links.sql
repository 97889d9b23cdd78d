SELECT 'Q2' AS rule_id, resource_type, resource_id, patient_id, 'encounter' AS field, encounter_id AS original_value,
       'Visit id not found among this dataset''s encounters' AS reason, file_name
FROM clinical_record ANTI JOIN unresolved_encounter USING (encounter_id)
WHERE encounter_id IS NOT NULL
UNION ALL
SELECT 'Q2', 'Encounter', encounter_id, patient_id, 'patient', patient_id,
       'Patient id not found among this dataset''s patients', file_name
FROM unresolved_encounter ANTI JOIN silver_patient USING (patient_id)
