SELECT condition_id, patient_id,
       if(suffix(code_text, '(finding)'), 'Social / other finding', 'Clinical condition') AS condition_kind,
       regexp_replace(code_text, ' \((disorder|finding|situation)\)$', '') AS condition, clinical_status,
       onset_at::DATE AS onset_date, year(onset_date)::INTEGER AS onset_year, abatement_at IS NULL AS is_ongoing
FROM silver_condition
