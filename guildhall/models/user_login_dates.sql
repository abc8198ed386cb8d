SELECT username, min(ts) AS first_login_ts, max(ts) FILTER (event_code = 2) AS last_login_ts
FROM {{successful_logins}} login
JOIN account_records account ON account.src = 'user' AND account.id = login.user_id
WHERE ts IS NOT NULL
GROUP BY ALL
