SELECT * FROM {{project.*}}
