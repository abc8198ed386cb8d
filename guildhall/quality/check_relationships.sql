WITH orphans(rule_name, missing_id) AS (
    SELECT 'link_person', prs_uid FROM person_orgs ANTI JOIN persons ON prs_uid = uid
    UNION ALL
    SELECT 'org_parent', child.parent_uid
    FROM organizations child ANTI JOIN organizations parent ON child.parent_uid = parent.uid
    UNION ALL
    SELECT 'opening_company', company_uid
    FROM openings ANTI JOIN organizations ON company_uid = organizations.uid
    UNION ALL
    SELECT 'contract_opening', opening_uid FROM contracts ANTI JOIN openings ON opening_uid = uid
    UNION ALL
    SELECT 'event_offer', offer_instance_id
    FROM offer_events ANTI JOIN offers ON offer_instance_id = instance_id
    UNION ALL
    SELECT 'activity_user', event.user_id
    FROM account_events event
    ANTI JOIN account_records account ON account.src = 'user' AND account.id = event.user_id
    UNION ALL
    SELECT 'ledger_term', booking.term_id
    FROM contract_details booking
    ANTI JOIN contract_details term ON term.src = 'term' AND term.id = booking.term_id
    WHERE booking.src = 'ledger'
)
SELECT rule_name, missing_id, count(*) AS child_rows
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
