SELECT 'org_directory' AS model_name, 'selected' AS reason, 0 AS build_level, count(*) AS row_count
FROM {{org_directory}}
UNION ALL SELECT 'person_directory', 'selected', 1, count(*) FROM {{person_directory}}
UNION ALL SELECT 'account_login_activity', 'ancestor', 0, count(*) FROM {{account_login_activity}}
UNION ALL SELECT 'user_login_dates', 'selected', 1, count(*) FROM {{user_login_dates}}
