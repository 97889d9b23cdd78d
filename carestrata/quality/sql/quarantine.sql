SELECT * FROM quarantine_reference_links
UNION ALL SELECT * FROM quarantine_record_links
UNION ALL SELECT * FROM quarantine_required_fields
