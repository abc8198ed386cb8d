WITH logins AS (
    SELECT user_id, ts,
           CAST(date_trunc('month', min(ts) OVER (PARTITION BY user_id)) AS DATE) AS cohort_month
    FROM {{successful_logins}}
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM logins GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, ts) AS INTEGER) AS months_later,
       count(DISTINCT user_id) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM logins
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_users
