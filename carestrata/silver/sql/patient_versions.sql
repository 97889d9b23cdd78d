SELECT resource_id AS patient_id, r->>'$.gender' AS gender, iso_time(r->>'$.birthDate')::DATE AS birth_date,
       iso_time(r->>'$.deceasedDateTime') AS deceased_at, (r->>'$.deceasedDateTime') IS NOT NULL AS is_deceased,
       r->>'$.maritalStatus.coding[0].code' AS marital_status, r->>'$.address[0].city' AS city,
       r->>'$.address[0].state' AS state, r->>'$.address[0].postalCode' AS postal_code, file_name, entry_index
FROM patient_record WHERE resource_type = 'Patient'
