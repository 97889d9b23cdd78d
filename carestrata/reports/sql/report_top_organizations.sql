WITH named AS (
    SELECT r->>'$.identifier[0].value' AS site, r->>'$.name' AS organization
    FROM reference_record WHERE resource_type = 'Organization'
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY loaded_at DESC, file_name DESC, entry_index DESC) = 1
), sited AS (
    SELECT * FROM plain_visit JOIN named ON site = link_key(organization_link) WHERE organization IS NOT NULL
)
SELECT *, (rank() OVER (PARTITION BY ranking ORDER BY value DESC))::INTEGER AS rank
FROM (
    SELECT 'visits' AS ranking, organization, count(*)::DOUBLE AS value
    FROM sited WHERE visit_year = 2021 GROUP BY organization
    UNION ALL
    SELECT 'cost', organization, round(exact_sum(claim_cost_usd), 2)
    FROM sited WHERE claim_cost_usd IS NOT NULL GROUP BY organization
)
QUALIFY rank <= 10
