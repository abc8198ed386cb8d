WITH RECURSIVE links AS (
    SELECT child.uid, parent.uid AS parent
    FROM organizations child LEFT JOIN organizations parent ON parent.uid = child.parent_uid
),
walks(visited, upcoming) AS (
    SELECT [uid], parent FROM links
    UNION ALL
    SELECT list_append(visited, uid), parent
    FROM walks JOIN links ON uid = upcoming
    WHERE NOT list_contains(visited, uid)
)
SELECT visited[1] AS org_uid, visited[-1] AS ancestor_uid,
       CAST(len(visited) - 1 AS INTEGER) AS distance, upcoming IS NULL AS is_root
FROM walks
