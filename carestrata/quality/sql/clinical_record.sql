SELECT resource_type, resource_id, file_name,
       if(resource_type IN ('Immunization', 'Claim'),
          link_target(r->>'$.patient.reference'), link_target(r->>'$.subject.reference')) AS patient_id,
       if(resource_type = 'Claim', link_target(r->>'$.item[0].encounter[0].reference'),
          link_target(r->>'$.encounter.reference')) AS encounter_id
FROM patient_record
WHERE resource_type IN ('Condition', 'Procedure', 'Immunization', 'MedicationRequest', 'Observation', 'Claim')
