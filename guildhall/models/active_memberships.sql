SELECT DISTINCT ON (username)
       username, membership_category, bought.created_ts AS update_ts, effective_on
FROM {{plan_subscriptions}} bought
JOIN account_records account ON account.src = 'user' AND account.id = bought.user_id
WHERE expires_on > DATE '2025-01-01' AND NOT ends_with(lower(username), 'invalid')
ORDER BY username, membership_fee DESC NULLS FIRST, bought.created_ts DESC NULLS FIRST,
         bought.id DESC, membership_category
