WITH names AS (
    SELECT instance_id, 'OFFER' AS plan_domain, instance_id AS target FROM offers
    UNION ALL
    SELECT instance_id, 'CONTRACT', term.contract_id
    FROM offers JOIN contract_details term ON term.src = 'term' AND term.id = offers.term_id
)
SELECT DISTINCT ON (instance_id)
       instance_id AS offer_id, id IS NOT NULL AS is_sri_enabled, id AS plan_id,
       CAST(ifnull(rate, 0) AS DECIMAL(5, 2)) AS sri_rate_increase_percent,
       ifnull(cadence_months, 0) AS sri_cadence_months
FROM names
LEFT JOIN {{numbered_rate_plans}} USING (plan_domain, target)
ORDER BY instance_id, id DESC
