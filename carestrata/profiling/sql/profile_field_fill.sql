SELECT f.resource_type, field, filled, records, round_even(1000 * filled / records, 0) / 10 AS fill_pct
FROM (SELECT resource_type, field, count(*) AS filled FROM top_level_member WHERE NOT is_empty GROUP BY ALL) AS f
JOIN gold_record_counts AS t ON f.resource_type IS NOT DISTINCT FROM t.resource_type
