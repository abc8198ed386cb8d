SELECT * FROM {{hourly_limit.*}}
