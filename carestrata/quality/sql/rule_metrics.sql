SELECT *, action = 'FAIL' AND violations > 0 AS stops_run
FROM (
    SELECT 'entries.has_resource_type' AS rule, 'FAIL' AS action, count(*) AS checked,
           count(*) - count(resource_type) AS violations FROM any_record
    UNION ALL SELECT 'entries.has_full_url', 'FAIL', count(*), count(*) - count(full_url) FROM any_record
    UNION ALL SELECT 'practitioner.has_npi', 'FAIL', count(*), count(*) - count(npi) FROM silver_practitioner
    UNION ALL SELECT 'organization.has_key', 'FAIL', count(*), count(*) - count(link_key) FROM silver_organization
    UNION ALL SELECT 'location.has_key_or_is_kind', 'FAIL', count(*),
                     count(*) FILTER (link_key IS NULL AND mode IS DISTINCT FROM 'kind') FROM silver_location
    UNION ALL SELECT 'patient.has_birth_date', 'WARN', count(*), count(*) - count(birth_date) FROM silver_patient
    UNION ALL SELECT 'patient.has_gender', 'WARN', count(*), count(*) - count(gender) FROM silver_patient
    UNION ALL SELECT 'encounter.has_start', 'WARN', count(*), count(*) - count(start_at) FROM silver_encounter
    UNION ALL SELECT 'condition.has_code', 'WARN', count(*), count(*) - count(code) FROM silver_condition
    UNION ALL SELECT 'procedure.has_code', 'WARN', count(*), count(*) - count(code) FROM silver_procedure
    UNION ALL SELECT 'immunization.has_vaccine_code', 'WARN', count(*), count(*) - count(vaccine_code)
              FROM silver_immunization
    UNION ALL SELECT 'medication_request.drug_code_or_reference', 'WARN', count(*),
                     count(*) - count(coalesce(rx_code, medication_link)) FROM silver_medication_request
    UNION ALL SELECT 'observation.has_value_type', 'WARN', count(*), count(*) - count(value_type)
              FROM silver_observation
    UNION ALL SELECT 'observation_component.has_code', 'WARN', count(*), count(*) - count(code)
              FROM silver_observation_component
    UNION ALL SELECT 'claim.has_total', 'WARN', count(*), count(*) - count(total_amount) FROM silver_claim
)
