WITH outside(table_name, column_name, bad_value) AS (
    SELECT 'openings', 'status', status FROM openings
    WHERE status NOT IN ('CANCELLED', 'FILLED', 'REQUESTED', 'DRAFT', 'IN_REVIEW')
    UNION ALL
    SELECT 'openings', 'job_type', job_type FROM openings
    WHERE job_type NOT IN ('FIXED_PRICE', 'HOURLY')
    UNION ALL
    SELECT 'openings', 'contractor_tier', contractor_tier FROM openings
    WHERE contractor_tier NOT IN ('ENTRY_LEVEL', 'INTERMEDIATE', 'EXPERT')
    UNION ALL
    SELECT 'offer_events', 'state', state FROM offer_events
    WHERE state NOT IN ('DRAFT', 'ACTIVE', 'VIEWED', 'ACCEPTED', 'DECLINED', 'WITHDRAWN',
                        'EXPIRED', 'CANCELED', 'CHANGED')
    UNION ALL
    SELECT 'contracts', 'status', status FROM contracts
    WHERE status NOT IN ('ACTIVE', 'CLOSED', 'PAUSED')
    UNION ALL
    SELECT 'person_orgs', 'act_status', CAST(act_status AS VARCHAR) FROM person_orgs
    WHERE act_status NOT IN (1, 2)
)
SELECT table_name, column_name, bad_value, count(*) AS row_count FROM outside GROUP BY ALL
