SELECT user_id, username, first_login_ts, last_login_ts, is_not_fls
FROM (
    SELECT story.user_id, min(story.ts) AS first_login_ts,
           max(if(event_code = 2, story.ts, NULL)) AS last_login_ts,
           bool_or(event_code = 130) AS is_not_fls
    FROM {{story}} story
    SEMI JOIN {{request}} request
           ON request.success
          AND coalesce(request.request_id, request.request_id1)
            = coalesce(story.request_id, story.request_id1)
    WHERE event_code IN (2, 130)
    GROUP BY story.user_id
)
JOIN {{user}} account ON account.id = user_id
