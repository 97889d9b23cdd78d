SELECT resource_id AS claim_id, link_target(r->>'$.patient.reference') AS patient_id,
       link_target(r->>'$.item[0].encounter[0].reference') AS encounter_id, r->>'$.status' AS status,
       r->>'$.type.coding[0].code' AS claim_type, r->>'$.use' AS use,
       iso_time(r->>'$.billablePeriod.start') AS billable_start, iso_time(r->>'$.billablePeriod.end') AS billable_end,
       as_number(r->>'$.total.value') AS total_amount, r->>'$.total.currency' AS currency,
       if(json_type(r, '$.item') = 'ARRAY', json_array_length(r, '$.item'), NULL)::INTEGER AS line_items,
       r->>'$.provider.reference' AS provider_link, file_name
FROM patient_record WHERE resource_type = 'Claim'
