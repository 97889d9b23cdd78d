WITH observed AS (
    SELECT r, [name FOR name IN json_keys(r) IF prefix(name, 'value') AND json_type(r, '/' || name) <> 'NULL'] AS names
    FROM patient_record WHERE resource_type = 'Observation'
), items AS (
    SELECT 'value_type' AS section,
           coalesce(list_min(names), if((r->>'$.component') IS NULL, 'none', 'component')) AS item
    FROM observed
    UNION ALL
    SELECT 'unit', r->>'$.valueQuantity.unit' FROM observed WHERE (r->>'$.valueQuantity') IS NOT NULL
)
SELECT section, (row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, item))::INTEGER AS position,
       item, count(*) AS observations
FROM items GROUP BY section, item QUALIFY section = 'value_type' OR position <= 15
