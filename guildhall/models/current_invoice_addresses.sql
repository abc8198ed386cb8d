SELECT DISTINCT ON (company_rid, developer_rid)
       company_rid, developer_rid, id, country, state, city, postal_code, street,
       count(*) OVER (PARTITION BY company_rid, developer_rid) AS live_addresses
FROM account_records
WHERE src = 'invoice_address' AND removed_ts IS NULL
ORDER BY company_rid, developer_rid, created_ts DESC NULLS FIRST, id DESC
