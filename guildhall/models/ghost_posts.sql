SELECT uid, company_uid, site_source, created_ts, 'off_network_payment' AS ghost_reason
FROM {{flagged_openings}}
WHERE is_published AND site_source = 'micro_payments' AND off_the_network IS NOT FALSE
UNION ALL
SELECT uid, company_uid, site_source, created_ts, 'hidden_without_hire'
FROM {{flagged_openings}}
WHERE is_published AND site_source IN ('direct_hire', 'fls-direct-contract')
  AND is_hidden IS NOT FALSE AND NOT is_hired
