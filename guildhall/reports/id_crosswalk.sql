WITH holders AS (
    SELECT 'person' AS holder, uid, legacy_ref, legacy_id, created_on FROM persons
    UNION ALL
    SELECT 'organization', uid, legacy_ref, legacy_id, created_on FROM organizations
),
ids AS (
    SELECT *, 'rid' AS id_kind, CAST(legacy_ref AS VARCHAR) AS id_text
    FROM holders
    WHERE legacy_ref <> 0
    UNION ALL
    SELECT *, 'nid', lower(legacy_id) FROM holders WHERE legacy_id <> ''
)
SELECT holder, uid, id_kind, id_text, count(*) OVER same_id AS shared_by,
       first(uid) OVER (same_id ORDER BY created_on DESC, uid) = uid AS is_preferred
FROM ids
WINDOW same_id AS (PARTITION BY holder, id_kind, id_text)
