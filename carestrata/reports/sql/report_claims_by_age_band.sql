SELECT age_band, band_order, count(*) AS claims, count(DISTINCT patient_id) AS patients,
       exact_sum(amount_usd) AS amount_usd
FROM gold_fact_claim LEFT JOIN current_patient USING (patient_id) GROUP BY ALL
