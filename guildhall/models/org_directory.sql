WITH owner_links AS (
    SELECT DISTINCT ON (org_uid) org_uid, prs_uid, act_status
    FROM person_orgs
    WHERE is_owner = 1
    ORDER BY org_uid, act_status, created_on DESC, prs_uid
),
account_types(org_type, legacy_type, account_type) AS (
    VALUES (1, 1, 'Client'), (1, 2, 'Agency'), (2, 2, 'Freelancer')
),
listed AS (
    SELECT org.uid AS org_uid, account.id AS user_id, agency.id AS agency_id,
           person.uid AS person_id, lower(person.legacy_id) AS username, account_type,
           if(act_status IN (1, 2), act_status = 1, NULL) AS is_owner_active,
           NOT org.is_active AS is_account_closed,
           md5(concat(org.country, '~!~', org.state, '~!~', org.city)) AS org_geo_hash,
           org.created_on
    FROM organizations org
    LEFT JOIN account_types USING (org_type, legacy_type)
    LEFT JOIN account_records agency
           ON agency.src = 'agency' AND agency.company_rid = org.legacy_ref
    LEFT JOIN owner_links link ON link.org_uid = org.uid
    LEFT JOIN persons person ON person.uid = link.prs_uid
    LEFT JOIN account_records account
           ON account.src = 'user' AND lower(account.username) = person.legacy_id
    WHERE org.legacy_ref IS NULL OR org.legacy_ref <> 0
)
SELECT * EXCLUDE (created_on), row_number() OVER per_owner = 1 AS is_latest_org
FROM listed
WINDOW per_owner AS (
    PARTITION BY person_id, account_type
    ORDER BY is_owner_active DESC, created_on DESC, org_uid, user_id, agency_id
)
