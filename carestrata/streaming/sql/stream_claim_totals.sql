SELECT year(iso_time(r->>'$.billablePeriod.start'))::INTEGER AS billed_year, r->>'$.type.coding[0].code' AS claim_type,
       count(*) AS claims, exact_sum(as_number(r->>'$.total.value')) AS amount_usd
FROM latest_record WHERE resource_type = 'Claim' GROUP BY ALL
