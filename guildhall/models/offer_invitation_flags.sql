WITH invitations AS (
    SELECT DISTINCT id, top_level_org_uid, lower(invitee_type) AS kind, person_uid, org_uid
    FROM account_records
    JOIN organizations ON legacy_ref = company_rid
    WHERE src = 'invitation' AND regexp_full_match(relationship_type, 'legacy.byo', 'is')
)
SELECT instance_id AS offer_id, count(id) > 0 AS is_byo, count(id) AS invitation_count
FROM offers
LEFT JOIN invitations
       ON top_level_org_uid = client_org_id
      AND (kind = 'freelancer' AND person_uid = vendor_person_id
           OR kind = 'agency' AND org_uid = vendor_team_id)
GROUP BY instance_id
