WITH yearly AS (
    SELECT patient_id, measure, measured_year, count(*) AS readings, exact_mean(value) AS mean_value
    FROM gold_fact_vitals
    WHERE measure IN ('BMI', 'Systolic BP', 'Diastolic BP', 'Glucose')
      AND patient_id IS NOT NULL AND measured_year IS NOT NULL
    GROUP BY ALL
)
SELECT y.patient_id, y.measure, y.measured_year, (y.measured_year - year(birth_date))::INTEGER AS age_reached,
       y.readings, y.mean_value, earlier.measured_year AS previous_year, earlier.mean_value AS previous_mean
FROM yearly AS y
ASOF LEFT JOIN yearly AS earlier
     ON y.patient_id = earlier.patient_id AND y.measure = earlier.measure AND y.measured_year > earlier.measured_year
LEFT JOIN current_patient AS p ON p.patient_id = y.patient_id
