SELECT DISTINCT aged_patient_versions.*, regexp_extract(age_band, '\d+')::INTEGER AS band_order
FROM aged_patient_versions SEMI JOIN latest_record USING (file_name, entry_index)
