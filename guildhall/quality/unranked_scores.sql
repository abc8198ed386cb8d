WITH clients AS (SELECT uid, legacy_ref FROM organizations WHERE grain_name = 'client'),
segments AS {{projected_segments}},
scores AS (
    SELECT d.*, post.uid IS NOT NULL AS has_opening, post.company_uid
    FROM opening_details d
    LEFT JOIN openings post ON post.uid = d.opening_uid
),
checked(score_id, src_table_name, opening_uid, has_opening, has_client, has_segment) AS (
    SELECT id, 'match.fjp_ltv', opening_uid, has_opening,
           EXISTS (FROM clients WHERE legacy_ref = employer),
           EXISTS (FROM segments WHERE quality_value = pred_label)
    FROM scores
    WHERE src = 'match_score'
    UNION ALL
    SELECT id, 'cltvv2.openings', opening_uid, has_opening,
           EXISTS (FROM clients WHERE uid = company_uid),
           EXISTS (FROM segments WHERE dollar_amount BETWEEN min_value AND max_value)
    FROM scores
    WHERE src = 'value_score'
)
SELECT score_id, src_table_name, opening_uid,
       if(has_opening, if(has_client, 'no_segment', 'no_client'), 'no_opening') AS reason
FROM checked
WHERE NOT (has_opening AND has_client AND has_segment)
