-- Over the entries of bundle_files.
WITH of_files AS (
    SELECT count(*) AS files_in_bronze,
           count(*) - count(*) FILTER (bundle_resource_type = 'Bundle') AS files_not_bundles,
           coalesce(sum(len(entries)), 0)::BIGINT AS records_in_bronze
    FROM parsed_file
), in_context AS (
    SELECT file_name, bundle_type, resource_type,
           count(*) FILTER (resource_type = 'Patient') OVER (PARTITION BY file_name) AS people,
           row_number() OVER (PARTITION BY resource_type, resource_id) AS nth_copy
    FROM file_record
), of_records AS (
    SELECT count(*) AS rows_in_silver,
           count(DISTINCT file_name) FILTER (bundle_type = 'transaction' AND people <> 1)
               AS patient_files_without_one_patient,
           count(*) FILTER (resource_type = 'Encounter') AS encounters,
           count(*) FILTER (resource_type = 'DocumentReference') AS document_references,
           count(*) FILTER (resource_type = 'ExplanationOfBenefit') AS explanations_of_benefit,
           count(*) FILTER (nth_copy = 2) AS duplicate_resource_ids
    FROM in_context
), of_tables AS (
    SELECT coalesce(sum(abs(difference)), 0)::BIGINT AS typed_rows_missing FROM record_accounting
), of_issues AS (
    SELECT count(*) AS quarantined_issues FROM quarantine
)
SELECT *, records_in_bronze = rows_in_silver
          AND len(list_distinct([encounters, document_references, explanations_of_benefit])) = 1
          AND files_not_bundles + patient_files_without_one_patient + duplicate_resource_ids + typed_rows_missing = 0
          AS passed
FROM of_files POSITIONAL JOIN of_records POSITIONAL JOIN of_tables POSITIONAL JOIN of_issues
