SELECT *
FROM (
    SELECT username, if(verification_status = 'PASSED', verification_type, NULL) AS passed,
           ts - make_dt_interval(0, 0, 0, extract(SECOND FROM ts) % 1) AS whole_second
    FROM {{verification}}
)
PIVOT (max(whole_second) FOR passed IN (
    'REALNESS' realness_ts, 'LIVENESS' liveness_ts, 'ID_BADGE' id_badge_ts,
    'PARTIAL_BADGE' partial_badge_ts, 'IDV_NO_BADGE' idv_no_badge_ts
))
