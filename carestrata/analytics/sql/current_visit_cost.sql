SELECT v.resource_id AS encounter_id, v.r->>'$.type[0].text' AS visit_type,
       year(iso_time(v.r->>'$.period.start'))::INTEGER AS visit_year,
       exact_sum(as_number(c.r->>'$.total.value')) AS cost_usd
FROM latest_record AS v
LEFT JOIN latest_record AS c
       ON c.resource_type = 'Claim' AND (c.r->>'$.type.coding[0].code') = 'institutional' AND c.visit = v.resource_id
WHERE v.resource_type = 'Encounter' GROUP BY ALL
