SELECT file_name, entry_index, resource_id AS note_id, patient AS patient_id, visit AS encounter_id,
       r->>'$.status' AS status, iso_time(r->>'$.date') AS written_at,
       r->>'$.content[0].attachment.contentType' AS content_type,
       try(decode(note)) AS note_text, octet_length(note) AS note_bytes
FROM (
    SELECT *, r->>'$.content[0].attachment.data' AS encoded,
           CASE WHEN regexp_full_match(encoded, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                THEN from_base64(encoded) END AS note
    FROM distinct_record WHERE resource_type = 'DocumentReference'
)
