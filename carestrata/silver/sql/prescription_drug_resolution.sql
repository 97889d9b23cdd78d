SELECT p.file_name, p.entry_index, p.resource_id AS medication_request_id, p.patient AS patient_id,
       CASE WHEN (p.r->>'$.medicationCodeableConcept.coding[0].code') IS NOT NULL THEN 'direct'
            WHEN m.full_url IS NOT NULL THEN 'linked'
            WHEN (p.r->>'$.medicationReference.reference') IS NULL THEN 'none'
            ELSE 'broken_link' END AS route,
       if(route = 'linked', m.r->>'$.code.coding[0].code',
          p.r->>'$.medicationCodeableConcept.coding[0].code') AS rx_code,
       if(route = 'linked', m.r->>'$.code.text', p.r->>'$.medicationCodeableConcept.text') AS medicine
FROM distinct_record AS p
LEFT JOIN addressed_record AS m
       ON m.resource_type = 'Medication' AND m.file_name = p.file_name
      AND m.full_url = (p.r->>'$.medicationReference.reference')
WHERE p.resource_type = 'MedicationRequest'
