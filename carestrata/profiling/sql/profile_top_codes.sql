SELECT resource_type,
       (row_number() OVER (PARTITION BY resource_type ORDER BY uses DESC, system, code, display))::INTEGER AS position,
       system, code, display, uses, (sum(uses) OVER (PARTITION BY resource_type, system))::BIGINT AS system_uses
FROM (SELECT *, count(*) AS uses FROM used_coding GROUP BY ALL)
QUALIFY position <= 10
