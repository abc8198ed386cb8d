WITH stories AS (
    SELECT DISTINCT id, user_id, ts, event_code
    FROM account_events
    WHERE src = 'story' AND user_id IS NOT NULL AND loaded_at <= ts + INTERVAL 7 DAY
),
breaks AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS is_break
    FROM stories
),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY user_id ORDER BY ts) AS session_number
    FROM breaks
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS story_count,
       count(*) FILTER (event_code IN (2, 130)) AS login_count
FROM numbered
GROUP BY user_id, session_number
