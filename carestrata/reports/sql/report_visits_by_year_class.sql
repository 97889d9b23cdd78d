SELECT visit_year, visit_class, count(*) AS visits,
       (sum(count(*)) OVER (PARTITION BY visit_year))::BIGINT AS year_visits,
       exact_mean(duration_minutes) AS average_minutes
FROM plain_visit WHERE visit_year BETWEEN 2000 AND 2022 GROUP BY visit_year, visit_class
