SELECT condition, visit_type, visit_year, count(*) AS visits, exact_sum(cost_usd) AS cost_usd
FROM (
    SELECT DISTINCT visit AS encounter_id,
           regexp_replace(r->>'$.code.text', ' \((disorder|finding|situation)\)$', '') AS condition
    FROM latest_record WHERE resource_type = 'Condition'
) JOIN current_visit_cost USING (encounter_id)
WHERE condition IS NOT NULL GROUP BY ALL
