SELECT resource_type, typed_rows
FROM (
    SELECT (SELECT count(*) FROM silver_patient) AS Patient,
           (SELECT count(*) FROM silver_encounter) AS Encounter,
           (SELECT count(*) FROM silver_condition) AS Condition,
           (SELECT count(*) FROM silver_procedure) AS Procedure,
           (SELECT count(*) FROM silver_immunization) AS Immunization,
           (SELECT count(*) FROM silver_medication_request) AS MedicationRequest,
           (SELECT count(*) FROM silver_observation) AS Observation,
           (SELECT count(*) FROM silver_claim) AS Claim,
           (SELECT count(*) FROM silver_practitioner) AS Practitioner,
           (SELECT count(*) FROM silver_organization) AS Organization,
           (SELECT count(*) FROM silver_location) AS Location
) UNPIVOT (typed_rows FOR resource_type IN (COLUMNS(*)))
