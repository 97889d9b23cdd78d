WITH candidates AS (
    SELECT resource_type,
           [json_extract_string(r, name)
            FOR name IN ['effectiveDateTime', 'recordedDate', 'authoredOn', 'onsetDateTime', 'performedDateTime',
                         'occurrenceDateTime', 'issued', 'date', 'created']
            IF json_type(r, name) = 'VARCHAR'] AS own,
           [start FOR start IN json_extract_string(r, ['$.period.start', '$.billablePeriod.start',
                                                       '$.performedPeriod.start', '$.effectivePeriod.start'])
            IF start <> ''] AS starts
    FROM patient_record
)
SELECT resource_type, min(day) AS first_date, max(day) AS last_date, count(*) AS with_date
FROM (SELECT resource_type, left(coalesce(own[1], starts[1]), 10) AS day FROM candidates)
WHERE day <> '' GROUP BY ALL
