-- Over the entries of bundle_files.
SELECT nullif(files_in_bronze, 0) AS files_loaded, nullif(rows_in_silver, 0) AS records_loaded,
       typed_rows_missing AS records_lost_in_flattening, duplicate_resource_ids AS duplicate_ids, quarantined_issues
FROM reconciliation_totals
