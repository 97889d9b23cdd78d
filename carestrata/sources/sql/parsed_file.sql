SELECT parsed_text.*, delivery, in_utc(modified_at) AS modified_at
FROM parsed_text JOIN bundle_files USING (file_name)
WHERE NOT changed
