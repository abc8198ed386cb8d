WITH charged AS (
    SELECT term.contract_id,
           max(struct(charge.created_ts, charge.id, service_fee_pct)).service_fee_pct AS fee
    FROM {{ledger}} charge
    JOIN {{term}} term ON term.id = term_id
    WHERE trx_type = 'APAdjustment' AND accounting_subtype = 'Service Fee'
      AND service_fee_pct IS NOT NULL
    GROUP BY term.contract_id
)
SELECT contract.id AS contract_id,
       coalesce(fee, rate_percent, CAST(CASE
           WHEN group_uid IN ('700000000000000101', '700000000000000102', '700000000000000107') THEN 15
           WHEN delivery_model ILIKE 'DIRECT_CONTRACT%' THEN 5
           WHEN delivery_model ILIKE 'PLATFORM_REMOTE' THEN 0
           ELSE 10
       END AS decimal(5, 2))) AS service_fee_percent
FROM {{contracts}} contract
JOIN {{openings}} opening ON opening.uid = opening_uid
LEFT JOIN charged ON charged.contract_id = contract.id
LEFT JOIN {{fee_override}} override ON override.contract_id = contract.id
LEFT JOIN {{rate_card}} ON lookup_code = talent_fee_reason
