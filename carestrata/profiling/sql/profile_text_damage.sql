SELECT file_name, length(content) - length(replace(content, chr(65533), '')) AS replacement_chars,
       len(regexp_extract_all(content, '\x{C3}[\x{80}-\x{BF}]')) AS double_encoded,
       replacement_chars > 0 OR double_encoded > 0 AS damaged
FROM bundle_files
