SELECT user_id, ts, event_code
FROM account_events
WHERE src = 'story' AND event_code IN (2, 130)
  AND ifnull(request_id, request_id1) IN (
      SELECT ifnull(request_id, request_id1) FROM account_events WHERE src = 'request' AND success
  )
