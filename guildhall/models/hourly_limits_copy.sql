SELECT id, contract_id, weekly_hours, created_ts FROM contract_details WHERE src = 'hourly_limit'
