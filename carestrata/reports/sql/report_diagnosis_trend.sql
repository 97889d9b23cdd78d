SELECT 'onset' AS chart, condition_kind, onset_year, NULL::VARCHAR AS clinical_status, count(*) AS diagnoses
FROM gold_fact_condition WHERE onset_year BETWEEN 2000 AND 2022 GROUP BY condition_kind, onset_year
UNION ALL
SELECT 'status', condition_kind, NULL, clinical_status, count(*)
FROM gold_fact_condition WHERE condition_kind = 'Clinical condition' GROUP BY condition_kind, clinical_status
