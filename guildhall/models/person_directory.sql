WITH agencies AS (
    SELECT DISTINCT ON (prs_uid) prs_uid, org.legacy_ref, org_name
    FROM person_orgs link
    JOIN organizations org ON org.uid = link.org_uid AND org_type = 1 AND legacy_type = 2
    WHERE is_default AND act_status = 1
    ORDER BY prs_uid, link.created_on DESC, org_uid
),
freelancers AS (
    SELECT * FROM {{org_directory}} WHERE is_latest_org AND account_type = 'Freelancer'
)
SELECT person.uid AS person_id, account.id AS user_id, lower(person.legacy_id) AS username,
       NOT person.is_active AS is_account_closed,
       left(person.city, 255) AS city, left(person.zip, 255) AS zip,
       md5(concat(person.country, '~!~', person.state, '~!~', person.city)) AS profile_geo_hash,
       agencies.legacy_ref AS default_agency_team_id, agencies.org_name AS default_team_name,
       freelancers.org_uid AS company_uid,
       freelancers.is_account_closed AS is_company_account_closed,
       freelancers.is_owner_active IS TRUE AS is_provider,
       freelancers.is_owner_active IS TRUE AS is_owner_active
FROM persons person
LEFT JOIN account_records account
       ON account.src = 'user' AND lower(account.username) = lower(person.legacy_id)
LEFT JOIN agencies ON agencies.prs_uid = person.uid
LEFT JOIN freelancers ON freelancers.person_id = person.uid
