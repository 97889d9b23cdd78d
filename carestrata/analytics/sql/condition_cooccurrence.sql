WITH diagnosed AS (
    SELECT *, count(*) OVER (PARTITION BY condition) AS patients
    FROM (
        SELECT DISTINCT patient_id, condition FROM gold_fact_condition
        WHERE condition_kind = 'Clinical condition' AND patient_id IS NOT NULL AND condition IS NOT NULL
    )
)
SELECT a.condition AS condition_a, b.condition AS condition_b, count(*) AS patients_both,
       a.patients AS patients_a, b.patients AS patients_b,
       count(*) * (SELECT count(DISTINCT patient_id) FROM diagnosed) / (a.patients * b.patients) AS lift
FROM diagnosed AS a JOIN diagnosed AS b ON a.patient_id = b.patient_id AND a.condition < b.condition
GROUP BY a.condition, b.condition, a.patients, b.patients
