SELECT *
FROM (
    SELECT plan_domain, cadence_months, rate,
           try_cast(try_cast(trim(domain_id) AS decimal(38, 0)) AS bigint) AS domain_id
    FROM {{rate_plan}}
    WHERE cadence_months > 0 AND NOT deleted AND trim(domain_id) RLIKE r'^[+-]?\d+(\.\d+)?\z'
)
WHERE domain_id IS NOT NULL
