-- Every visit twice over: once as its record stands, and once per combination of resolved links.
SELECT v.*, coalesce(class_name, v.class_code) AS visit_class, type_text AS visit_type,
       start_at::DATE AS visit_date, year(start_at)::INTEGER AS visit_year,
       (floor(epoch(end_at)) - floor(epoch(start_at)))::BIGINT AS seconds,
       sign(seconds) * ((abs(seconds) + 3) // 6) / 10 AS duration_minutes,
       (SELECT exact_sum(total_amount) FROM silver_claim AS c
        WHERE c.encounter_id = v.encounter_id AND claim_type = 'institutional') AS claim_cost_usd
FROM (
    SELECT *, false AS is_resolved FROM unresolved_encounter
    UNION ALL BY NAME
    SELECT *, true AS is_resolved FROM silver_encounter
) AS v
LEFT JOIN visit_class_name USING (class_code)
