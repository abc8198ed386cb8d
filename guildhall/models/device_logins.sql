SELECT * EXCLUDE (loaded_at), 2 AS event_code,
       TIMESTAMP '2025-02-01' AS dw_create_ts, 0 AS dw_create_user_id
FROM {{device_login_events}}
