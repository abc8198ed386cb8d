WITH agencies AS (
    SELECT prs_uid, legacy_ref AS default_agency_team_id, org_name AS default_team_name,
           row_number() OVER (
               PARTITION BY prs_uid ORDER BY link.created_on DESC NULLS LAST, org_uid
           ) AS place
    FROM {{person_orgs}} link
    JOIN {{organizations}} ON uid = org_uid AND org_type = 1 AND legacy_type = 2
    WHERE act_status = 1 AND is_default
)
SELECT person.* EXCEPT (person.city, person.zip), person.uid AS person_id,
       lower(person.legacy_id) AS username, account.id AS user_id,
       left(person.city, 255) AS city, left(person.zip, 255) AS zip,
       md5(array_join(array(person.country, person.state, person.city), '~!~', '')) AS profile_geo_hash,
       NOT person.is_active AS is_account_closed, default_agency_team_id, default_team_name,
       company.org_uid AS company_uid, company.is_account_closed AS is_company_account_closed,
       company.created_on AS company_created_on, date(company.created_on) AS company_created_date,
       company.is_owner_active IS TRUE AS is_owner_active,
       company.is_owner_active IS TRUE AS is_provider
FROM {{persons}} person
LEFT JOIN {{org_directory}} company
       ON company.person_id = person.uid AND account_type = 'Freelancer' AND is_latest_org
LEFT JOIN (SELECT * FROM agencies WHERE place = 1) ON prs_uid = person.uid
LEFT JOIN {{user}} account ON lower(account.username) = lower(person.legacy_id)
