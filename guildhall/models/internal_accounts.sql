WITH internal AS (
    SELECT company_rid, username
    FROM account_records
    WHERE src = 'entity' AND (company_rid IS NOT NULL OR username IS NOT NULL)
      AND id IN (
          SELECT entity_id FROM account_records WHERE src = 'entity_flag' AND entity_type_flag = 'I'
      )
)
SELECT 'company' AS grain_name, company_rid AS client_id, NULL AS username FROM internal
UNION
SELECT 'user', NULL, username FROM internal
