WITH placed AS (
    SELECT file_name, row_number() OVER (ORDER BY strlen(content), file_name) - 1 AS place, count(*) OVER () AS n
    FROM bundle_files
), drawn AS (
    SELECT file_name, n, list_contains([floor(i * (n / 50)) FOR i IN range(50)], place) AS sampled FROM placed
)
SELECT resource_type, count(*) FILTER (sampled) AS sample_records,
       count(DISTINCT file_name) FILTER (sampled) AS sample_files,
       sample_records * max(n) / (SELECT count(*) FROM drawn WHERE sampled) AS estimated_records,
       count(*) AS total_records
FROM file_record JOIN drawn USING (file_name) GROUP BY resource_type
