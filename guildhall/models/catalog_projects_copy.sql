SELECT id, person_uid, title, status, created_ts FROM account_records WHERE src = 'project'
