WITH fact_keys AS (
    SELECT 'encounter' AS kind, patient_id, visit_year AS year, organization_id FROM gold_fact_encounter
    UNION ALL SELECT 'condition', patient_id, onset_year, NULL FROM gold_fact_condition
    UNION ALL SELECT 'medication', patient_id, prescribed_year, NULL FROM gold_fact_medication
    UNION ALL SELECT 'procedure', patient_id, performed_year, NULL FROM gold_fact_procedure
    UNION ALL SELECT 'immunization', patient_id, vaccine_year, NULL FROM gold_fact_immunization
    UNION ALL SELECT 'vitals', patient_id, measured_year, NULL FROM gold_fact_vitals
    UNION ALL SELECT 'claim', patient_id, billed_year, NULL FROM gold_fact_claim
), relationships AS (
    SELECT kind, unnest(if(kind = 'encounter', ['patient', 'year', 'organization'], ['patient', 'year'])) AS dimension
    FROM unnest(['encounter', 'condition', 'medication', 'procedure', 'immunization', 'vitals', 'claim']) AS t(kind)
), tested AS (
    SELECT kind, MAP {
        'patient': if(patient_id IS NULL, NULL, (patient_id IN (SELECT patient_id FROM gold_dim_patient)) IS TRUE),
        'year': year BETWEEN 1920 AND 2022,
        'organization': if(organization_id IS NULL, NULL,
                           (organization_id IN (SELECT organization_id FROM gold_dim_organization)) IS TRUE)
    } AS is_known
    FROM fact_keys
)
SELECT 'gold_fact_' || kind AS fact, dimension, count(is_known) AS fact_rows,
       count(is_known) - count(is_known[dimension]) AS null_keys,
       count(*) FILTER (is_known[dimension]) AS matched, count(*) FILTER (NOT is_known[dimension]) AS orphans
FROM relationships LEFT JOIN tested USING (kind) GROUP BY ALL
