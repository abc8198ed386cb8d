SELECT id, company_rid, title, country, status, created_ts
FROM account_records
WHERE src = 'company'
