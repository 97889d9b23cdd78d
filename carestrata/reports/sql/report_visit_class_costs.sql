SELECT visit_class, count(*) AS visits, count(claim_cost_usd) AS costed_visits,
       exact_sum(claim_cost_usd) AS visit_cost_usd, exact_mean(claim_cost_usd) AS average_cost_usd
FROM plain_visit GROUP BY ALL
