SELECT roles.*, doctor.target_id AS practitioner_id, site.target_id AS organization_id, place.target_id AS location_id
FROM (
    SELECT DISTINCT file_name, entry_index, resource_id AS role_id, r->>'$.code[0].coding[0].code' AS role_code,
           r->>'$.code[0].text' AS role_text, r->>'$.practitioner.identifier.value' AS npi,
           r->>'$.organization.identifier.value' AS organization_key,
           r->>'$.location[0].identifier.value' AS location_key
    FROM reference_record WHERE resource_type = 'PractitionerRole'
) AS roles
LEFT JOIN reference_target AS doctor ON doctor.sought = 'Practitioner' AND doctor.link_key = npi
LEFT JOIN reference_target AS site ON site.sought = 'Organization' AND site.link_key = organization_key
LEFT JOIN reference_target AS place ON place.sought = 'Location' AND place.link_key = location_key
