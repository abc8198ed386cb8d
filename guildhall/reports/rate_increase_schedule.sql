SELECT id AS plan_id, CAST(step AS INTEGER) AS step_number,
       CAST(created_ts + to_months(CAST(step * cadence_months AS INTEGER)) AS DATE) AS due_date,
       pow(1 + rate * 0.01, step) AS rate_factor
FROM (SELECT *, unnest(range(1, 25)) AS step FROM contract_details WHERE src = 'rate_plan')
WHERE step * cadence_months BETWEEN 1 AND 24
  AND deleted = false AND rate IS NOT NULL AND created_ts IS NOT NULL
