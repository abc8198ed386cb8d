WITH providers AS (
    SELECT DISTINCT person_id, username AS name, company_uid AS company
    FROM {{person_directory}} WHERE is_provider
),
logins AS (FROM {{user_login_dates}})
SELECT person_id, name AS username, company AS company_uid,
       (SELECT min(m.first_login_ts) FROM logins m WHERE lower(m.username) = name) AS first_login_ts,
       (SELECT max(m.last_login_ts) FROM logins m WHERE lower(m.username) = name) AS last_login_ts,
       (SELECT min(m.email_verified_ts) FROM {{email_verified_times}} m
        WHERE lower(m.username) = name) AS email_verified_ts,
       (SELECT max(m.id_badge_ts) FROM {{verification_times}} m
        WHERE lower(m.username) = name) AS id_badge_ts,
       EXISTS (FROM {{active_memberships}} m WHERE lower(m.username) = name) AS has_membership,
       EXISTS (FROM {{internal_accounts}} m WHERE lower(m.username) = name) AS is_internal,
       (SELECT m.entity_id FROM {{entity_owner_flags}} m
        WHERE m.subtype = 'Freelancer' AND m.is_latest AND m.person_uid = person_id) AS entity_id,
       (SELECT min(m.country_code) FROM {{invoice_geography}} m
        WHERE m.client_id IS NULL AND m.freelancer_id = persons.legacy_ref) AS invoice_country_code
FROM providers
JOIN persons ON persons.uid = person_id
