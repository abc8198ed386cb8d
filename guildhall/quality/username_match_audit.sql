SELECT uid AS person_id, legacy_id,
       count(*) FILTER (lower(username) = legacy_id) AS one_sided_matches,
       count(id) AS folded_matches,
       CASE count(id) WHEN 0 THEN 'no_user' WHEN 1 THEN 'case_only' ELSE 'ambiguous' END AS finding
FROM persons
LEFT JOIN account_records ON src = 'user' AND lower(username) = lower(legacy_id)
WHERE legacy_id IS NOT NULL
GROUP BY uid, legacy_id
HAVING one_sided_matches <> 1 OR folded_matches <> 1
