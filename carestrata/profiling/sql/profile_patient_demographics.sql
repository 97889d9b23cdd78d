WITH people AS (
    SELECT r, r->>'$.address[0].city' AS city, (r->>'$.address[0]') IS NOT NULL AS has_address
    FROM patient_record WHERE resource_type = 'Patient'
), births AS (
    SELECT r->>'$.birthDate' AS born, count(*) AS n FROM people WHERE born <> '' GROUP BY ALL
)
SELECT 'gender' AS metric, r->>'$.gender' AS item, count(*) AS n FROM people GROUP BY 2
UNION ALL SELECT 'state', r->>'$.address[0].state', count(*) FROM people WHERE has_address GROUP BY 2
UNION ALL (SELECT 'top_city', city, count(*) FROM people WHERE has_address GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 5)
UNION ALL SELECT 'cities', NULL, count(DISTINCT city) FROM people
UNION ALL SELECT 'deceased', NULL, count(*) FROM people
          WHERE (r->>'$.deceasedDateTime') IS NOT NULL OR json_extract(r, '$.deceasedBoolean')::VARCHAR = 'true'
UNION ALL (SELECT 'birth_min', born, n FROM births ORDER BY born LIMIT 1)
UNION ALL (SELECT 'birth_max', born, n FROM births ORDER BY born DESC LIMIT 1)
