SELECT 'Q2' AS rule_id, resource_type, resource_id, patient_id, 'patient' AS field, patient_id AS original_value,
       'Patient id not found among this dataset''s patients' AS reason, file_name
FROM clinical_record ANTI JOIN silver_patient USING (patient_id)
UNION ALL
SELECT 'Q4', 'Patient', patient_id, patient_id, 'gender', NULL, 'Gender missing', file_name
FROM silver_patient WHERE gender IS NULL
UNION ALL
SELECT 'Q4', 'Observation', observation_id, patient_id, 'code', NULL, 'Observation has no code', file_name
FROM silver_observation WHERE code IS NULL
