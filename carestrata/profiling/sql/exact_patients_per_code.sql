SELECT resource_type, code, count(*) AS records, count(DISTINCT patient_id) AS patients
FROM (
    SELECT 'Condition' AS resource_type, code, patient_id FROM silver_condition
    UNION ALL SELECT 'Procedure', code, patient_id FROM silver_procedure
    UNION ALL SELECT 'Observation', code, patient_id FROM silver_observation
    UNION ALL SELECT 'Immunization', vaccine_code, patient_id FROM silver_immunization
    UNION ALL SELECT 'MedicationRequest', rx_code, patient_id FROM silver_medication_request
)
WHERE code IS NOT NULL GROUP BY ALL
