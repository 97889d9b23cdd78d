SELECT measure_group, measure, unit, count(*) AS readings, exact_mean(value) AS average_value
FROM gold_fact_vitals GROUP BY ALL
