SELECT lower(account.username) AS username, min(ts) AS email_verified_ts
FROM (SELECT user_id, min(ts) AS ts FROM {{registration}} WHERE event_code IN (1, 6) GROUP BY 1)
JOIN {{user}} account ON account.id = user_id
GROUP BY 1
