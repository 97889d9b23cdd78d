SELECT encounter_id, patient_id, class_code, visit_class, visit_type, reason_text, visit_date, visit_year,
       duration_minutes, organization_id, practitioner_id, location_id, location_match, claim_cost_usd
FROM described_visit WHERE is_resolved
