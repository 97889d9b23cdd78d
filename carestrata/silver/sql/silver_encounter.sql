-- For each link, the list of the ids it matches; unnesting the lists gives every combination of matches.
WITH matched AS (
    SELECT *,
        (SELECT list(practitioner_id) FROM silver_practitioner WHERE npi = link_key(practitioner_link)) AS doctors,
        (SELECT list(organization_id) FROM silver_organization AS o
         WHERE o.link_key = link_key(organization_link)) AS sites,
        (SELECT list(location_id) FROM silver_location AS l WHERE l.link_key = link_key(location_link)) AS places,
        (SELECT list(location_id) FROM silver_location WHERE location_id = link_key(location_link)) AS homes
    FROM unresolved_encounter
)
SELECT matched.* EXCLUDE (doctors, sites, places, homes), doctor AS practitioner_id, site AS organization_id,
       coalesce(place, home) AS location_id,
       if(place IS NULL, if(home IS NULL, NULL, 'id'), 'identifier') AS location_match
FROM matched,
     unnest(coalesce(doctors, [NULL])) AS a(doctor),
     unnest(coalesce(sites, [NULL])) AS b(site),
     unnest(coalesce(places, [NULL])) AS c(place),
     unnest(coalesce(if(place IS NULL, homes, NULL), [NULL])) AS d(home)
