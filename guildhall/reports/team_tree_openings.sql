SELECT ancestor_uid AS org_uid, count(DISTINCT tree.org_uid) AS team_count,
       count(uid) FILTER (distance = 0) AS own_openings, count(uid) AS tree_openings,
       max(created_ts) AS last_post_ts
FROM {{team_ancestors}} tree
LEFT JOIN openings ON organization_uid = tree.org_uid
GROUP BY ancestor_uid
