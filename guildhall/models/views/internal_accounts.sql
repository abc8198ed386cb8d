SELECT DISTINCT grain_name, if(grain_name = 'company', company_rid, NULL) AS client_id,
       if(grain_name = 'user', username, NULL) AS username
FROM {{entity}}
LATERAL VIEW explode(array('company', 'user')) AS grain_name
WHERE id IN (SELECT entity_id FROM {{entity_flag}} WHERE entity_type_flag = 'I')
  AND (company_rid IS NOT NULL OR username IS NOT NULL)
