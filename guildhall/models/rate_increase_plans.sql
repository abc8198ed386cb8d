SELECT plan_domain, target AS domain_id, cadence_months, rate
FROM {{numbered_rate_plans}}
WHERE target IS NOT NULL
