SELECT * EXCLUDE (entry_index) FROM patient_versions
