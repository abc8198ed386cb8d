SELECT username,
       max(passed_at) FILTER (kind = 'REALNESS') AS realness_ts,
       max(passed_at) FILTER (kind = 'LIVENESS') AS liveness_ts,
       max(passed_at) FILTER (kind = 'ID_BADGE') AS id_badge_ts,
       max(passed_at) FILTER (kind = 'PARTIAL_BADGE') AS partial_badge_ts,
       max(passed_at) FILTER (kind = 'IDV_NO_BADGE') AS idv_no_badge_ts
FROM (
    SELECT username, verification_type AS kind,
           if(verification_status = 'PASSED', date_trunc('second', ts), NULL) AS passed_at
    FROM account_events
    WHERE src = 'verification'
)
GROUP BY username
