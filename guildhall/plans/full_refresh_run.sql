WITH sizes(model_name, row_count) AS (
    SELECT 'client_quality_mart', count(*) FROM {{client_quality_mart}}
    UNION ALL SELECT 'offer_fact', count(*) FROM {{offer_fact}}
    UNION ALL SELECT 'org_directory', count(*) FROM {{org_directory}}
    UNION ALL SELECT 'person_directory', count(*) FROM {{person_directory}}
    UNION ALL SELECT 'contract_service_fees', count(*) FROM {{contract_service_fees}}
    UNION ALL SELECT 'openings_staging', count(*) FROM {{openings_staging}}
    UNION ALL SELECT 'account_login_activity', count(*) FROM {{account_login_activity}}
    UNION ALL SELECT 'user_login_dates', count(*) FROM {{user_login_dates}}
    UNION ALL SELECT 'email_verified_times', count(*) FROM {{email_verified_times}}
    UNION ALL SELECT 'active_memberships', count(*) FROM {{active_memberships}}
    UNION ALL SELECT 'entity_owner_flags', count(*) FROM {{entity_owner_flags}}
    UNION ALL SELECT 'invited_relationships', count(*) FROM {{invited_relationships}}
    UNION ALL SELECT 'internal_accounts', count(*) FROM {{internal_accounts}}
    UNION ALL SELECT 'device_logins', count(*) FROM {{device_logins}}
    UNION ALL SELECT 'verification_times', count(*) FROM {{verification_times}}
    UNION ALL SELECT 'invoice_geography', count(*) FROM {{invoice_geography}}
    UNION ALL SELECT 'submitted_proposals', count(*) FROM {{submitted_proposals}}
    UNION ALL SELECT 'rate_increase_plans', count(*) FROM {{rate_increase_plans}}
    UNION ALL SELECT 'hourly_limits_copy', count(*) FROM {{hourly_limits_copy}}
    UNION ALL SELECT 'legacy_agencies_copy', count(*) FROM {{legacy_agencies_copy}}
    UNION ALL SELECT 'legacy_companies_copy', count(*) FROM {{legacy_companies_copy}}
    UNION ALL SELECT 'catalog_projects_copy', count(*) FROM {{catalog_projects_copy}}
)
SELECT model_name,
       if(model_name = 'client_quality_mart', 'marts', 'staging') AS layer,
       if(model_name IN ('client_quality_mart', 'offer_fact'), 'table', 'view') AS materialized,
       row_count
FROM sizes
