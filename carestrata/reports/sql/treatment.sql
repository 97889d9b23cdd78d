SELECT 'medicine' AS kind, medicine AS name, patient_id, prescribed_year AS year FROM gold_fact_medication
UNION ALL SELECT 'procedure', procedure, patient_id, performed_year FROM gold_fact_procedure
UNION ALL SELECT 'vaccine', vaccine, patient_id, vaccine_year FROM gold_fact_immunization
