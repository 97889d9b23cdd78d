SELECT COLUMNS('_id$'), claim_type, total_amount AS amount_usd, billable_start::DATE AS billed_date,
       year(billed_date)::INTEGER AS billed_year
FROM silver_claim
