SELECT visit_type, count(*) AS visits, (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS rank
FROM plain_visit WHERE visit_year = 2021 GROUP BY visit_type QUALIFY rank <= 12
