WITH RECURSIVE touches AS MATERIALIZED (
    SELECT DISTINCT unnest([m.file_name, h.file_name]) AS a, unnest([h.file_name, m.file_name]) AS b
    FROM (SELECT file_name, full_url FROM patient_record UNION SELECT file_name, link FROM nested_link) AS m
    JOIN patient_record AS h USING (full_url)
), connected(file_name, a) AS (
    SELECT DISTINCT file_name, file_name FROM patient_record
    UNION
    SELECT file_name, b FROM connected JOIN touches USING (a)
), grouped AS (
    SELECT file_name, min(a) AS group_name, count(DISTINCT a) AS group_files FROM connected GROUP BY ALL
)
SELECT *, (
    SELECT count(DISTINCT patient_id) FROM silver_patient JOIN grouped AS mate USING (file_name)
    WHERE mate.group_name = g.group_name
) AS group_patients
FROM grouped AS g
