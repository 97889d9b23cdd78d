SELECT patient_id, effective_at, code, value_num, unit, component_index
FROM (SELECT * FROM silver_observation UNION ALL BY NAME SELECT * FROM silver_observation_component)
WHERE code IS NOT NULL AND value_num IS NOT NULL
