WITH results AS (
    SELECT *, unnest(if(len(links) > 0, range(len(links)), [NULL]))::INTEGER AS result_index
    FROM (
        SELECT *, [(element->>'$.reference') FOR element IN json_extract(r, '$.result[*]')] AS links
        FROM distinct_record WHERE resource_type = 'DiagnosticReport'
    )
)
SELECT d.file_name, d.entry_index, result_index, d.resource_id AS report_id, d.patient AS patient_id,
       d.r->>'$.code.text' AS report_text, iso_time(d.r->>'$.effectiveDateTime') AS effective_at,
       links[result_index + 1] AS result_link, o.full_url IS NOT NULL AS found, o.r->>'$.code.coding[0].code' AS code,
       as_number(o.r->>'$.valueQuantity.value') AS value_num, o.r->>'$.valueQuantity.unit' AS unit
FROM results AS d
LEFT JOIN addressed_record AS o
       ON o.resource_type = 'Observation' AND o.file_name = d.file_name AND o.full_url = links[result_index + 1]
