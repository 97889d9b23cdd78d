SELECT time_bucket(INTERVAL 1 MINUTE, modified_at) AS landed_at, count(*) AS files,
       sum(record_count)::BIGINT AS records, (sum(file_size) + 50000) // 100000 / 10 AS megabytes
FROM parsed_file GROUP BY ALL
