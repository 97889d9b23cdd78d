SELECT 'Q3' AS rule_id, resource_type, resource_id, patient_id, field, link AS original_value,
       CASE sought WHEN 'Practitioner' THEN 'No practitioner with this NPI in the reference file'
                   WHEN 'Organization' THEN 'No organization with this identifier in the reference file'
                   WHEN 'Location' THEN 'No location with this identifier in the reference file' END AS reason,
       file_name
FROM routed_link WHERE route = 'lost'
