WITH counted(table_name, row_count, filled) AS (
    SELECT 'persons', count(*), MAP {'legacy_id': count(legacy_id), 'email': count(email)}
    FROM persons
    UNION ALL
    SELECT 'organizations', count(*),
           MAP {'legacy_ref': count(legacy_ref), 'top_level_org_uid': count(top_level_org_uid)}
    FROM organizations
    UNION ALL
    SELECT 'openings', count(*),
           MAP {'status': count(status), 'organization_uid': count(organization_uid),
                'company_uid': count(company_uid), 'created_ts': count(created_ts)}
    FROM openings
    UNION ALL
    SELECT 'offers', count(*),
           MAP {'state': count(state), 'client_org_id': count(client_org_id),
                'client_team_id': count(client_team_id),
                'vendor_person_id': count(vendor_person_id)}
    FROM offers
    UNION ALL
    SELECT 'contracts', count(*), MAP {'opening_uid': count(opening_uid), 'status': count(status)}
    FROM contracts
    UNION ALL
    SELECT 'offer_events', count(*), MAP {'ts': count(ts)} FROM offer_events
    UNION ALL
    SELECT 'account_events', count(*), MAP {'user_id': count(user_id), 'ts': count(ts)}
    FROM account_events
)
SELECT table_name, entry.key AS column_name, row_count, row_count - entry.value AS null_count,
       row_count = entry.value AS passed
FROM (SELECT *, unnest(map_entries(filled)) AS entry FROM counted)
