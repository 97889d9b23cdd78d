SELECT batch, count(path) AS files, coalesce(sum(length), 0) / 1e6 AS megabytes,
       count(*) FILTER (file_size = length) AS already_there, count(*) FILTER (file_size <> length) AS wrong_size,
       count(path) - count(file_size) AS missing,
       coalesce(sum(length) FILTER (file_size IS DISTINCT FROM length), 0)::BIGINT AS bytes_to_copy,
       wrong_size + missing = 0 AS complete
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS batch)
LEFT JOIN landing_batch_plan USING (batch)
LEFT JOIN landed_listing USING (file_name)
GROUP BY batch
