SELECT lower(account.username) AS username, min(ts) AS email_verified_ts
FROM account_events event
JOIN account_records account ON account.src = 'user' AND account.id = event.user_id
WHERE event.src = 'registration' AND event_code IN (1, 6)
GROUP BY ALL
