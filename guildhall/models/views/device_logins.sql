SELECT * EXCEPT (username), lower(username) AS username,
       {{load_ts}} AS dw_create_ts, 0 AS dw_create_user_id
FROM {{device}}
WHERE event_code = 2
