SELECT login.user_id, username, min(ts) AS first_login_ts,
       max(ts) FILTER (event_code = 2) AS last_login_ts, bool_or(event_code = 130) AS is_not_fls
FROM {{successful_logins}} login
JOIN account_records account ON account.src = 'user' AND account.id = login.user_id
GROUP BY ALL
