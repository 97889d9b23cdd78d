SELECT * EXCLUDE (file_name, entry_index) FROM aged_patient_versions
