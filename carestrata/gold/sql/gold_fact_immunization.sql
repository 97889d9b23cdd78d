SELECT COLUMNS('_id$'), vaccine_text AS vaccine, occurred_at::DATE AS vaccine_date,
       year(vaccine_date)::INTEGER AS vaccine_year
FROM silver_immunization
