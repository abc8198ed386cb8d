WITH events AS (
    SELECT *, list_position(
        ['DRAFT', 'ACTIVE', 'ACCEPTED', 'DECLINED', 'WITHDRAWN', 'EXPIRED', 'CANCELED', 'CHANGED'],
        state
    ) AS step
    FROM offer_events
)
SELECT offer_instance_id AS offer_id, last(state ORDER BY ts, step) AS current_state,
       max(ts) AS state_ts, min(ts) FILTER (state = 'ACTIVE') AS first_active_ts,
       current_state IN ('DRAFT', 'ACTIVE') AS is_open
FROM events
WHERE ts IS NOT NULL AND step IS NOT NULL
GROUP BY offer_instance_id
