SELECT measure, age_band, if(measure = 'BMI', p.gender, NULL) AS gender,
       count(*) AS readings, exact_mean(value) AS average_value
FROM gold_fact_vitals LEFT JOIN current_patient AS p USING (patient_id)
WHERE measure IN ('BMI', 'Systolic BP', 'Diastolic BP') GROUP BY ALL
