SELECT file_name,
       CASE WHEN folder_size IS NULL THEN 'deleted' WHEN loaded_size IS NOT NULL THEN 'overwritten'
            WHEN same_as IS NULL THEN 'new' ELSE 'copy' END AS drift,
       same_as, loaded_size, folder_size
FROM (
    SELECT c.file_name, strlen(f.content) AS loaded_size, strlen(c.content) AS folder_size,
           (SELECT min(o.file_name) FROM bundle_files AS o
            WHERE o.content = c.content AND f.file_name IS NULL) AS same_as
    FROM landing_changes AS c LEFT JOIN bundle_files AS f ON f.file_name = c.file_name
    WHERE c.content IS DISTINCT FROM f.content
)
