SELECT kind, name, count(*) AS uses, (rank() OVER (PARTITION BY kind ORDER BY count(*) DESC))::INTEGER AS rank
FROM treatment GROUP BY kind, name QUALIFY rank <= 10
