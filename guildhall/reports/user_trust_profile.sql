WITH names AS (
    SELECT lower(username) AS username, count(*) AS account_count
    FROM account_records
    WHERE src = 'user' AND username IS NOT NULL
    GROUP BY ALL
)
SELECT names.username, account_count, email_verified_ts,
       count(DISTINCT id) AS device_login_count, count(DISTINCT loc_countrycode) AS login_countries,
       max(ts) AS last_device_login_ts,
       (
           SELECT count(DISTINCT verification_type) FROM account_events event
           WHERE src = 'verification' AND verification_status = 'PASSED'
             AND lower(event.username) = names.username
       ) AS passed_check_types
FROM names
LEFT JOIN {{email_verified_times}} USING (username)
LEFT JOIN {{device_login_events}} USING (username)
GROUP BY names.username, account_count, email_verified_ts
