WITH keys(rule_name, key_text) AS (
    SELECT 'org_legacy_ref', CAST(legacy_ref AS VARCHAR) FROM organizations WHERE legacy_ref <> 0
    UNION ALL SELECT 'user_name', lower(username) FROM account_records WHERE src = 'user'
    UNION ALL SELECT 'event_id', CAST(id AS VARCHAR) FROM account_events
    UNION ALL SELECT 'person_org_link', prs_uid || ':' || org_uid FROM person_orgs
)
SELECT rule_name, key_text, count(*) AS occurrences
FROM keys
GROUP BY ALL
HAVING count(key_text) > 1
