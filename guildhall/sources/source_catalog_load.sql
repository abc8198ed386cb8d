SELECT 'persons' AS table_name, 'persons' AS source_name, count(*) AS row_count FROM persons
UNION ALL SELECT 'organizations', 'organizations', count(*) FROM organizations
UNION ALL SELECT 'person_orgs', 'person_orgs', count(*) FROM person_orgs
UNION ALL SELECT 'openings', 'openings', count(*) FROM openings
UNION ALL SELECT 'offers', 'offers', count(*) FROM offers
UNION ALL SELECT 'offer_events', 'offer_events', count(*) FROM offer_events
UNION ALL SELECT 'contracts', 'contracts', count(*) FROM contracts
UNION ALL SELECT 'opening_details', src, count(*) FROM opening_details GROUP BY src
UNION ALL SELECT 'contract_details', src, count(*) FROM contract_details GROUP BY src
UNION ALL SELECT 'account_records', src, count(*) FROM account_records GROUP BY src
UNION ALL SELECT 'account_events', src, count(*) FROM account_events GROUP BY src
UNION ALL SELECT 'lookups', src, count(*) FROM lookups GROUP BY src
