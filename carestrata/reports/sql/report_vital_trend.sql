SELECT measured_year, count(*) AS readings, exact_mean(value) AS average_value
FROM gold_fact_vitals WHERE measure = 'BMI' AND measured_year BETWEEN 2000 AND 2022 GROUP BY ALL
