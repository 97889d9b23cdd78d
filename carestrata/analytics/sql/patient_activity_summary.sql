WITH activity AS (
    SELECT resource_type, patient_id FROM clinical_record WHERE resource_type <> 'Claim'
    UNION ALL BY NAME SELECT 'Claim' AS resource_type, patient_id, total_amount FROM silver_claim
    UNION ALL BY NAME SELECT 'Encounter' AS resource_type, patient_id, start_at FROM unresolved_encounter
)
SELECT patient_id, gender, age_band, count(*) FILTER (resource_type = 'Encounter') AS visits,
       count(*) FILTER (resource_type = 'Condition') AS diagnoses,
       count(*) FILTER (resource_type = 'MedicationRequest') AS prescriptions,
       count(*) FILTER (resource_type = 'Procedure') AS procedures,
       count(*) FILTER (resource_type = 'Immunization') AS vaccines,
       count(*) FILTER (resource_type = 'Observation') AS observations,
       count(*) FILTER (resource_type = 'Claim') AS claims, exact_sum(total_amount) AS claim_amount_usd,
       min(start_at::DATE) AS first_visit, max(start_at::DATE) AS last_visit
FROM current_patient LEFT JOIN activity USING (patient_id) GROUP BY ALL
