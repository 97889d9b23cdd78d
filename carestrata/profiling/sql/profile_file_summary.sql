SELECT count(*) AS files, sum(file_size)::BIGINT AS total_bytes, min(file_size) / 1000 AS min_kb,
       median(file_size) / 1000 AS median_kb, max(file_size) / 1000 AS max_kb,
       count(*) FILTER (bundle_type = 'transaction') AS transaction_files,
       count(*) FILTER (bundle_type = 'batch') AS batch_files, files - transaction_files - batch_files AS other_files,
       count(*) FILTER (len(string_split(file_name, '_')) < 3) AS non_patient_names,
       sum(n)::BIGINT AS total_entries, min(n) AS min_entries, median(n) AS median_entries,
       list(n ORDER BY n)[count(*) // 2 + 1] AS upper_median_entries, max(n) AS max_entries
FROM (SELECT *, coalesce(record_count, 0)::BIGINT AS n FROM parsed_file)
