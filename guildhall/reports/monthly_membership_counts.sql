WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))
                AS DATE) AS as_of
),
members AS (
    SELECT DISTINCT ON (as_of, user_id) as_of, membership_category, membership_fee
    FROM {{plan_subscriptions}}
    JOIN days ON effective_on <= as_of AND as_of < expires_on
    WHERE user_id IS NOT NULL
    ORDER BY as_of, user_id, membership_fee DESC NULLS FIRST, membership_category
)
SELECT as_of, membership_category, count(*) AS member_count,
       ifnull(sum(membership_fee), 0) AS fee_total
FROM members
GROUP BY ALL
