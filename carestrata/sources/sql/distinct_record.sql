-- Each entry of the patient files once, with its patient, its visit and its place in the order of loading.
SELECT *,
       (loaded_at, file_name, entry_index) AS load_order,
       CASE WHEN resource_type IN ('Immunization', 'Claim', 'ExplanationOfBenefit', 'AllergyIntolerance',
                                   'Device', 'SupplyDelivery')
            THEN link_target(r->>'$.patient.reference')
            ELSE link_target(r->>'$.subject.reference') END AS patient,
       CASE WHEN resource_type IN ('Claim', 'ExplanationOfBenefit')
            THEN link_target(r->>'$.item[0].encounter[0].reference')
            WHEN resource_type = 'DocumentReference' THEN link_target(r->>'$.context.encounter[0].reference')
            WHEN resource_type = 'MedicationAdministration' THEN link_target(r->>'$.context.reference')
            ELSE link_target(r->>'$.encounter.reference') END AS visit
FROM patient_record
QUALIFY row_number() OVER (PARTITION BY file_name, entry_index) = 1
