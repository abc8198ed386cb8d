WITH invitations AS (
    SELECT company_rid, invitee_type, offer_created_ms,
           CASE lower(invitee_type) WHEN 'agency' THEN org_uid END AS agency_uid,
           CASE lower(invitee_type) WHEN 'freelancer' THEN person_uid END AS freelancer_uid,
           regexp_full_match(relationship_type, 'legacy.byo', 'is') AS brought,
           regexp_full_match(relationship_type, 'manage.and.pay', 'is') AS managed
    FROM account_records
    WHERE src = 'invitation' AND (person_uid IS NOT NULL OR org_uid IS NOT NULL)
)
SELECT invitee_type, top_level_org_uid AS client_company_uid, agency_uid, freelancer_uid,
       bool_or(brought) AS is_byo, bool_or(managed) AS is_manage_and_pay,
       epoch_ms(min(offer_created_ms) FILTER (
           brought AND offer_created_ms BETWEEN -62135596800000 AND 253402300799999
       )) AS byo_ts
FROM invitations
JOIN organizations ON legacy_ref = company_rid
GROUP BY ALL
