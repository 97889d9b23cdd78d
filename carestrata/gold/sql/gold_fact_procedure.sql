SELECT COLUMNS('_id$'), regexp_replace(code_text, ' \((procedure|regime/therapy)\)$', '') AS procedure,
       performed_start::DATE AS performed_date, year(performed_date)::INTEGER AS performed_year
FROM silver_procedure
