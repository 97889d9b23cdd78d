SELECT * FROM distinct_record
WHERE resource_type IS NOT NULL AND resource_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY resource_type, resource_id ORDER BY load_order DESC) = 1
