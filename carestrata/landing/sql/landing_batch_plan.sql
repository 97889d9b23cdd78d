WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY length, file_name, path) - 1 AS place, count(*) OVER () AS n,
           regexp_matches(file_name, '^(hospitalInformation|practitionerInformation)') AS is_reference
    FROM (
        SELECT DISTINCT path, url_decode(string_split(path, '/')[-1]) AS file_name, length
        FROM source_listing WHERE suffix(path, '.json')
    )
), drawn AS (
    SELECT *, is_reference OR list_contains([floor(i * (n / 50)) FOR i IN range(50)], place) AS in_trial FROM placed
)
SELECT path, file_name, length, is_reference,
       if(in_trial, 1, 2 + (row_number() OVER (PARTITION BY in_trial ORDER BY file_name, path) - 1)
                           // ((count(*) OVER (PARTITION BY in_trial) + 3) // 4))::INTEGER AS batch
FROM drawn
