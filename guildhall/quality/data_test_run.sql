WITH strict_rules(check_name, rule_name) AS (
    SELECT 'check_unique_keys',
           unnest(['org_legacy_ref', 'user_name', 'event_id', 'person_org_link'])
    UNION ALL
    SELECT 'check_accepted_values',
           unnest(['openings.status', 'openings.job_type', 'openings.contractor_tier',
                   'offer_events.state', 'contracts.status', 'person_orgs.act_status'])
    UNION ALL
    SELECT 'check_relationships',
           unnest(['link_person', 'org_parent', 'opening_company', 'contract_opening',
                   'event_offer', 'activity_user', 'ledger_term'])
    UNION ALL
    SELECT 'check_offer_rules',
           unnest(['modified_before_created', 'event_before_created', 'accepted_without_terms',
                   'state_behind_events', 'next_not_mirrored'])
),
findings(check_name, rule_name) AS (
    SELECT 'check_unique_keys', rule_name FROM {{check_unique_keys}}
    UNION ALL
    SELECT 'check_accepted_values', table_name || '.' || column_name FROM {{check_accepted_values}}
    UNION ALL SELECT 'check_relationships', rule_name FROM {{check_relationships}}
    UNION ALL SELECT 'check_offer_rules', rule_name FROM {{check_offer_rules}}
)
SELECT check_name, rule_name, count(findings.rule_name) AS violations, violations = 0 AS passed
FROM strict_rules
LEFT JOIN findings USING (check_name, rule_name)
GROUP BY check_name, rule_name
UNION ALL
SELECT 'check_not_null', table_name || '.' || column_name, null_count, passed
FROM {{check_not_null}}
UNION ALL
SELECT 'check_value_ranges', rule_name, failed_rows, passed FROM {{check_value_ranges}}
UNION ALL
SELECT 'check_source_guarantees', * FROM {{check_source_guarantees}}
