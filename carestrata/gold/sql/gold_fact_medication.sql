SELECT COLUMNS('_id$'), status, rx_text AS medicine, authored_at::DATE AS prescribed_date,
       year(prescribed_date)::INTEGER AS prescribed_year
FROM silver_medication_request
