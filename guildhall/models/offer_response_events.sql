SELECT *
FROM offer_events
WHERE state IN ('ACCEPTED', 'DECLINED', 'WITHDRAWN', 'EXPIRED', 'CANCELED', 'CHANGED')
