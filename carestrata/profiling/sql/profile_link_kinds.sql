SELECT resource_type,
       CASE WHEN prefix(link, 'urn:uuid:') THEN 'urn:uuid (inside the bundle)'
            WHEN contains(link, '?') THEN 'conditional (search, e.g. Practitioner?identifier=...)'
            ELSE 'other: ' || split_part(link, '/', 1) END AS kind,
       count(*) AS links, count(*) FILTER (prefix(link, 'urn:uuid:') AND hit IS NULL) AS broken
FROM nested_link
LEFT JOIN (SELECT DISTINCT file_name, full_url AS link, true AS hit FROM patient_record) USING (file_name, link)
GROUP BY ALL
