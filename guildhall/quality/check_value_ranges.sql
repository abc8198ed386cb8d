WITH rules(rule_name, low, high) AS (
    VALUES ('weekly_hours', 0, 168), ('service_fee', 0, 100), ('cadence', 1, 12),
           ('projected_value', 0, NULL), ('quality_label', 1, 4)
),
tested(rule_name, amount) AS (
    SELECT 'weekly_hours', CAST(weekly_hours AS DECIMAL(38, 2))
    FROM contract_details WHERE src = 'hourly_limit'
    UNION ALL SELECT 'service_fee', service_fee_pct FROM contract_details WHERE src = 'ledger'
    UNION ALL SELECT 'cadence', cadence_months FROM contract_details WHERE src = 'rate_plan'
    UNION ALL SELECT 'projected_value', dollar_amount FROM opening_details WHERE src = 'value_score'
    UNION ALL SELECT 'quality_label', pred_label FROM opening_details WHERE src = 'match_score'
)
SELECT rule_name, count(amount) AS tested_rows,
       count(*) FILTER (amount < low OR amount > high) AS failed_rows,
       min(amount) AS lowest, max(amount) AS highest, 50 * failed_rows <= tested_rows AS passed
FROM rules
LEFT JOIN tested USING (rule_name)
GROUP BY rule_name
