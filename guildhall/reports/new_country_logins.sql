WITH logins AS (
    SELECT DISTINCT id, username, ts, loc_countrycode
    FROM {{device_login_events}}
    WHERE username IS NOT NULL AND ts IS NOT NULL AND loc_countrycode IS NOT NULL
)
SELECT *, lag(loc_countrycode) OVER history AS previous_countrycode,
       lag(ts) OVER history AS previous_ts,
       count(DISTINCT loc_countrycode) OVER history - 1 AS countries_before
FROM logins
WINDOW history AS (PARTITION BY username ORDER BY ts, id)
QUALIFY countries_before > 0
    AND count(*) OVER (PARTITION BY username, loc_countrycode ORDER BY ts, id) = 1
