SELECT * FROM {{company.*}}
