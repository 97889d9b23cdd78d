SELECT *
FROM (
    SELECT count(*) AS patients, count(*) FILTER (NOT is_deceased) AS alive,
           count(*) FILTER (is_deceased) AS deceased, avg(age_years) AS average_age
    FROM current_patient
) POSITIONAL JOIN (
    SELECT count(*) AS visits, count(DISTINCT patient_id) AS patients_with_visits,
           exact_mean(duration_minutes) AS average_visit_minutes, exact_sum(claim_cost_usd) AS visit_cost_usd,
           exact_mean(claim_cost_usd) AS average_cost_per_visit
    FROM plain_visit
) POSITIONAL JOIN (
    SELECT count(*) AS diagnoses, count(DISTINCT patient_id) AS patients_affected,
           count(*) FILTER (condition_kind = 'Clinical condition') AS clinical_diagnoses
    FROM gold_fact_condition
) POSITIONAL JOIN (
    SELECT count(*) AS prescriptions, count(DISTINCT patient_id) AS patients_prescribed FROM gold_fact_medication
)
POSITIONAL JOIN (SELECT count(*) AS procedures_done FROM gold_fact_procedure)
POSITIONAL JOIN (SELECT count(*) AS vaccines_given FROM gold_fact_immunization)
POSITIONAL JOIN (SELECT count(*) AS readings FROM gold_fact_vitals)
POSITIONAL JOIN (SELECT count(*) AS claims, exact_sum(amount_usd) AS claim_amount_usd FROM gold_fact_claim)
