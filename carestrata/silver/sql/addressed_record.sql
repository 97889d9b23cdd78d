-- The latest record of each type at each address of each file.
SELECT file_name, full_url, resource_type, r FROM distinct_record
QUALIFY row_number() OVER (PARTITION BY file_name, full_url, resource_type ORDER BY load_order DESC) = 1
