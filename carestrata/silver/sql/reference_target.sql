SELECT resource_type AS sought, link_key, route, resource_id AS target_id FROM offered_key
QUALIFY row_number() OVER (
    PARTITION BY resource_type, link_key ORDER BY route = 'id', (loaded_at, file_name, entry_index) DESC) = 1
