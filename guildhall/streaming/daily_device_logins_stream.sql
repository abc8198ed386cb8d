SELECT CAST(ts AS DATE) AS login_date, loc_countrycode,
       count(DISTINCT id) FILTER (on_time) AS on_time_logins,
       count(DISTINCT id) FILTER (NOT on_time) AS late_logins,
       count(DISTINCT username) FILTER (on_time) AS on_time_users
FROM (SELECT *, loaded_at <= ts + INTERVAL 24 HOUR AS on_time FROM {{device_login_events}})
WHERE ts IS NOT NULL
GROUP BY ALL
