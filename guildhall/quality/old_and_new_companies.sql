(
    SELECT DISTINCT ON (company_rid) true AS is_old, company_rid, title, country
    FROM account_records
    WHERE src = 'company' AND company_rid IS NOT NULL
    ORDER BY company_rid, created_ts DESC, id DESC
)
UNION ALL
SELECT false, legacy_ref, org_name, country
FROM organizations
WHERE org_type = 1 AND legacy_ref <> 0
