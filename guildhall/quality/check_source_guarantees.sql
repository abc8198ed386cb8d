WITH ids(name, id) AS (
    SELECT 'persons.uid', uid FROM persons
    UNION ALL SELECT 'organizations.uid', uid FROM organizations
    UNION ALL SELECT 'openings.uid', uid FROM openings
    UNION ALL SELECT 'opening_details.id', id FROM opening_details
    UNION ALL SELECT 'offers.instance_id', instance_id FROM offers
    UNION ALL SELECT 'contracts.id', id FROM contracts
    UNION ALL SELECT 'contract_details.id', id FROM contract_details
    UNION ALL SELECT 'account_records.id', id FROM account_records
    UNION ALL SELECT 'account_events.id', id FROM account_events WHERE id IS NULL
    UNION ALL
    SELECT 'account_events.id', id FROM (SELECT DISTINCT * FROM account_events WHERE id IS NOT NULL)
),
id_columns(name) AS (
    SELECT unnest(['persons.uid', 'organizations.uid', 'openings.uid', 'opening_details.id',
                   'offers.instance_id', 'contracts.id', 'contract_details.id',
                   'account_records.id', 'account_events.id'])
),
nulls(name, violations) AS (
    SELECT name, (SELECT count(*) FROM ids WHERE ids.name = c.name AND id IS NULL)
    FROM id_columns AS c
    UNION ALL SELECT 'person_orgs.prs_uid', count(*) - count(prs_uid) FROM person_orgs
    UNION ALL SELECT 'person_orgs.org_uid', count(*) - count(org_uid) FROM person_orgs
    UNION ALL SELECT 'opening_details.src', count(*) - count(src) FROM opening_details
    UNION ALL
    SELECT 'offer_events.offer_instance_id', count(*) - count(offer_instance_id) FROM offer_events
    UNION ALL SELECT 'offer_events.loaded_at', count(*) - count(loaded_at) FROM offer_events
    UNION ALL SELECT 'contract_details.src', count(*) - count(src) FROM contract_details
    UNION ALL SELECT 'account_records.src', count(*) - count(src) FROM account_records
    UNION ALL SELECT 'account_events.src', count(*) - count(src) FROM account_events
    UNION ALL SELECT 'account_events.loaded_at', count(*) - count(loaded_at) FROM account_events
    UNION ALL SELECT 'lookups.src', count(*) - count(src) FROM lookups
),
repeated AS (SELECT name FROM ids WHERE id IS NOT NULL GROUP BY name, id HAVING count(*) > 1)
SELECT name || ':filled' AS rule_name, violations, violations = 0 AS passed FROM nulls
UNION ALL
SELECT name || ':one_row', count(repeated.name), count(repeated.name) = 0
FROM id_columns
LEFT JOIN repeated USING (name)
GROUP BY name
