WITH counted AS (
    SELECT *,
           CASE WHEN loaded_at < '2024-01-01' THEN 1 WHEN loaded_at < '2024-10-01' THEN 2 ELSE 3 END
               AS batch
    FROM (FROM {{offer_response_events}} UNION ALL FROM offer_events WHERE state = 'ACTIVE')
)
SELECT offer_instance_id AS offer_id, max(ts) FILTER (state <> 'ACTIVE') AS offer_response_ts,
       bool_or(state = 'ACTIVE') AS is_visible_offer,
       min(batch) AS first_batch, max(batch) AS last_batch
FROM counted
GROUP BY ALL
