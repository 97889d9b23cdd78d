SELECT resource_type, member.key AS field, member.type AS json_kind,
       member.type = 'NULL' OR member.value::VARCHAR IN ('""', '[]', '{}') AS is_empty
FROM any_record, json_each(r) AS member
WHERE json_type(r) = 'OBJECT'
