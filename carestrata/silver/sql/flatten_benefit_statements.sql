SELECT s.file_name, s.entry_index, s.resource_id AS statement_id, s.patient AS patient_id, s.visit AS encounter_id,
       link_target(s.r->>'$.claim.reference') AS claim_id, s.r->>'$.insurer.display' AS insurer,
       iso_time(s.r->>'$.created') AS created_at, as_number(s.r->>'$.total[0].amount.value') AS stated_usd,
       as_number(s.r->>'$.payment.amount.value') AS paid_usd, c.resource_id IS NOT NULL AS claim_found,
       as_number(c.r->>'$.total.value') AS claimed_usd
FROM distinct_record AS s
LEFT JOIN latest_record AS c ON c.resource_type = 'Claim' AND c.resource_id = link_target(s.r->>'$.claim.reference')
WHERE s.resource_type = 'ExplanationOfBenefit'
