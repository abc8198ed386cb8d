-- DuckDB reads JSON numbers as doubles, so this holds for amounts of up to 15 digits.
SELECT row_id AS instance_id,
       CASE
           WHEN json_exists(doc, '$.milestoneTerms') THEN 'Fixed'
           WHEN list_has_any(json_keys(doc), ['hourlyTerms', 'stipendTerms']) THEN 'Hourly'
       END AS job_type_name,
       TRY_CAST(doc ->> '$.hourlyTerms.rate.amount' AS DECIMAL(38, 2)) AS hourly_rate,
       TRY_CAST(doc ->> '$.milestoneTerms.budget.amount' AS DECIMAL(38, 2)) AS bid_amount,
       ifnull(TRY_CAST(doc ->> '$.stipendTerms.amount.amount' AS DECIMAL(38, 2)), 0)
           AS weekly_payment_amount
FROM {{json_documents}}
WHERE origin = 'offer_terms'
