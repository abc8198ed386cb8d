SELECT DISTINCT * EXCLUDE (loaded_at), CAST(ts AS DATE) AS event_date FROM {{device_login_events}}
