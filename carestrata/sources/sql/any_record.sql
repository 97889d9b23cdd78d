-- The rows of both entry tables, with the parsed record as `r`.
SELECT * REPLACE (in_utc(loaded_at) AS loaded_at), strict_json(resource) AS r
FROM (SELECT *, false AS is_reference FROM bundle_entries UNION ALL SELECT *, true FROM reference_entries)
