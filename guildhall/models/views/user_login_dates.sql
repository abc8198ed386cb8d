SELECT username, min(first_login_ts) AS first_login_ts, max(last_login_ts) AS last_login_ts
FROM {{account_login_activity}}
WHERE first_login_ts IS NOT NULL
GROUP BY username
