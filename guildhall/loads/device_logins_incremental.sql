SELECT DISTINCT * EXCLUDE (loaded_at),
       CASE WHEN loaded_at < '2024-01-01' THEN 1 WHEN loaded_at < '2024-10-01' THEN 2 ELSE 3 END
           AS load_run
FROM {{device_login_events}}
