SELECT org.uid AS company_uid,
       (SELECT count(*) FROM openings post WHERE post.company_uid = org.uid) AS opening_count,
       (SELECT min(created_ts) FROM openings post WHERE post.company_uid = org.uid)
           AS first_post_ts,
       (SELECT max(created_ts) FROM openings post WHERE post.company_uid = org.uid) AS last_post_ts,
       (SELECT count(*) FROM offers WHERE client_org_id = org.uid) AS offer_count,
       (SELECT count(DISTINCT vendor_person_id) FROM offers WHERE client_org_id = org.uid)
           AS vendor_count,
       (
           SELECT count(*) FROM contracts JOIN openings post ON post.uid = opening_uid
           WHERE post.company_uid = org.uid
       ) AS contract_count,
       (
           SELECT first(pred_label ORDER BY score.created_ts DESC, id DESC)
           FROM opening_details score JOIN openings post ON post.uid = opening_uid
           WHERE post.company_uid = org.uid AND src = 'match_score' AND pred_label IS NOT NULL
       ) AS latest_quality_label
FROM organizations org
WHERE grain_name = 'client'
