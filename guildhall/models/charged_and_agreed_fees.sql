WITH last_charges AS (
    SELECT DISTINCT ON (contract_id) contract_id, service_fee_pct
    FROM {{contract_charges}}
    ORDER BY contract_id, created_ts DESC, id DESC
)
SELECT contracts.id AS contract_id, last_charges.service_fee_pct AS charged_fee,
       CAST(coalesce(
           card.rate_percent,
           if(group_uid IN ('700000000000000101', '700000000000000102', '700000000000000107'),
              15, NULL),
           if(upper(delivery_model) LIKE 'DIRECT_CONTRACT%', 5, NULL),
           if(upper(delivery_model) LIKE 'PLATFORM_REMOTE', 0, 10)
       ) AS DECIMAL(5, 2)) AS agreed_fee
FROM contracts
JOIN openings ON openings.uid = contracts.opening_uid
LEFT JOIN last_charges ON last_charges.contract_id = contracts.id
LEFT JOIN contract_details override
       ON override.src = 'fee_override' AND override.contract_id = contracts.id
LEFT JOIN lookups card ON card.src = 'rate_card' AND card.lookup_code = override.talent_fee_reason
