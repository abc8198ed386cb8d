SELECT id, company_rid, title, status, created_ts FROM account_records WHERE src = 'agency'
