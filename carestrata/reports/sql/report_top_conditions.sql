SELECT *, (rank() OVER (PARTITION BY condition_kind ORDER BY patients_affected DESC))::INTEGER AS rank
FROM (
    SELECT condition_kind, condition, count(DISTINCT patient_id) AS patients_affected
    FROM gold_fact_condition WHERE patient_id IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= if(condition_kind = 'Clinical condition', 15, 10)
