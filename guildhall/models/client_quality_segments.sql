SELECT uid AS company_uid, legacy_ref AS client_id, quality_value, quality_segment, opening_uid,
       src_table_name
FROM organizations
LEFT JOIN {{client_quality_mart}} AS mart ON mart.company_uid = uid AND row_rank = 1
WHERE grain_name = 'client'
