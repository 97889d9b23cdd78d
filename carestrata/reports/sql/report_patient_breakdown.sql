SELECT 'age_band' AS chart, age_band AS category, vital_status AS series, band_order, count(*) AS patients
FROM current_patient GROUP BY age_band, vital_status, band_order
UNION ALL SELECT 'gender', gender, NULL, NULL, count(*) FROM current_patient GROUP BY gender
UNION ALL SELECT 'marital_status', marital_status, NULL, NULL, count(*) FROM current_patient GROUP BY marital_status
