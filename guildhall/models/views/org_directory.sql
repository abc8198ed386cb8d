WITH links AS (
    SELECT *, row_number() OVER (
        PARTITION BY org_uid ORDER BY act_status NULLS LAST, created_on DESC NULLS LAST, prs_uid
    ) AS place
    FROM {{person_orgs}}
    WHERE is_owner = 1
),
entries AS (
    SELECT org.* EXCEPT (org.city, org.zip), org.uid AS org_uid,
           left(org.city, 255) AS city, left(org.zip, 255) AS zip,
           md5(array_join(array(org.country, org.state, org.city), '~!~', '')) AS org_geo_hash,
           CASE WHEN org_type = 1 AND legacy_type = 1 THEN 'Client'
                WHEN org_type = 1 AND legacy_type = 2 THEN 'Agency'
                WHEN org_type = 2 AND legacy_type = 2 THEN 'Freelancer' END AS account_type,
           NOT org.is_active AS is_account_closed,
           owner.uid AS person_id, owner.legacy_id AS owner_legacy_id,
           owner.legacy_ref AS owner_legacy_ref, lower(owner.legacy_id) AS username,
           CASE act_status WHEN 1 THEN true WHEN 2 THEN false END AS is_owner_active,
           account.id AS user_id, agency.id AS agency_id,
           pmod(xxhash64(org.uid, account.id, agency.id), 4096) AS heat
    FROM {{organizations}} org
    LEFT JOIN (SELECT * FROM links WHERE place = 1) link ON link.org_uid = org.uid
    LEFT JOIN {{persons}} owner ON owner.uid = prs_uid
    LEFT JOIN {{user}} account ON lower(account.username) = owner.legacy_id
    LEFT JOIN {{agency}} agency ON agency.company_rid = org.legacy_ref
    WHERE org.legacy_ref IS DISTINCT FROM 0
),
-- Only the winners of the heats meet, so the organizations without an owner are no single task.
heats AS (
    SELECT *, row_number() OVER (
        PARTITION BY person_id, account_type, heat
        ORDER BY is_owner_active DESC NULLS LAST, created_on DESC NULLS LAST,
                 org_uid, user_id NULLS LAST, agency_id NULLS LAST
    ) = 1 AS has_won
    FROM entries
)
SELECT *, has_won AND row_number() OVER (
    PARTITION BY person_id, account_type, if(has_won, NULL, heat)
    ORDER BY is_owner_active DESC NULLS LAST, created_on DESC NULLS LAST,
             org_uid, user_id NULLS LAST, agency_id NULLS LAST
) = 1 AS is_latest_org
FROM heats
