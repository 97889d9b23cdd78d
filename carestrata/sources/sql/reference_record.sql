SELECT * FROM any_record WHERE is_reference
