-- The first decimal alone decides the rounding.
SELECT id, plan_domain, cadence_months, rate,
       TRY_CAST(round(TRY_CAST(
           regexp_extract(domain_id, '^ *([+-]?[0-9]+(\.[0-9])?)[0-9]* *$', 1) AS DECIMAL(38, 1)
       )) AS BIGINT) AS target
FROM contract_details
WHERE src = 'rate_plan' AND deleted = false AND cadence_months >= 1
