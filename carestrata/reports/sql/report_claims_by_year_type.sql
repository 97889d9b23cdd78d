SELECT claim_type, billed_year, count(*) AS claims, exact_sum(amount_usd) AS amount_usd
FROM gold_fact_claim GROUP BY claim_type, ROLLUP (billed_year)
HAVING grouping(billed_year) = 1 OR billed_year BETWEEN 2000 AND 2022
