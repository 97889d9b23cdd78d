SELECT condition, count(*) AS patients,
       count(*) FILTER (age_band = '0-17') AS age_0_17, count(*) FILTER (age_band = '18-34') AS age_18_34,
       count(*) FILTER (age_band = '35-49') AS age_35_49, count(*) FILTER (age_band = '50-64') AS age_50_64,
       count(*) FILTER (age_band = '65-79') AS age_65_79, count(*) FILTER (age_band = '80+') AS age_80_plus,
       count(*) FILTER (age_band IS NULL) AS no_patient
FROM (
    SELECT DISTINCT condition, patient_id FROM gold_fact_condition
    WHERE condition_kind = 'Clinical condition' AND patient_id IS NOT NULL
) LEFT JOIN current_patient USING (patient_id)
GROUP BY condition QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 10
