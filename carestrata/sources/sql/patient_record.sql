SELECT * FROM any_record WHERE NOT is_reference
