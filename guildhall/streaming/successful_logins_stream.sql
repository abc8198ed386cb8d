WITH timely AS (
    SELECT *, ifnull(request_id, request_id1) AS request_key
    FROM account_events
    WHERE loaded_at <= ts + INTERVAL 7 DAY
)
SELECT DISTINCT story.id AS story_id, story.user_id, story.ts, story.event_code, request_key
FROM timely story
JOIN timely request USING (request_key)
WHERE story.src = 'story' AND story.event_code IN (2, 130)
  AND request.src = 'request' AND request.success
  AND abs(epoch_us(story.ts) - epoch_us(request.ts)) <= 3600000000
