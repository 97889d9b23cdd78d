SELECT drug.route IS NOT NULL AS prescription_found, rx_code, medicine,
       year(iso_time(r->>'$.billablePeriod.start'))::INTEGER AS billed_year, count(*) AS claims,
       count(DISTINCT patient) AS patients, exact_sum(amount) AS amount_usd
FROM (SELECT *, as_number(r->>'$.total.value') AS amount FROM latest_record WHERE resource_type = 'Claim')
LEFT JOIN (SELECT * FROM prescription_drug_resolution SEMI JOIN latest_record USING (file_name, entry_index)) AS drug
       ON medication_request_id = link_target(r->>'$.prescription.reference')
WHERE (r->>'$.type.coding[0].code') = 'pharmacy'
GROUP BY ALL
