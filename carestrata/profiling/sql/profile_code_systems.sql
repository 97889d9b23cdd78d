SELECT resource_type, system, count(*) AS uses, count(DISTINCT code) AS codes FROM used_coding GROUP BY ALL
