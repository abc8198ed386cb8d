SELECT CAST(date_trunc('month', fee.created_ts) AS DATE) AS fee_month,
       address.country AS invoice_country, count(*) AS fee_rows,
       ifnull(sum(fee.amount), 0) AS fee_total
FROM contract_details fee
LEFT JOIN contract_details term ON term.src = 'term' AND term.id = fee.term_id
LEFT JOIN contracts ON contracts.id = term.contract_id
LEFT JOIN openings ON openings.uid = contracts.opening_uid
LEFT JOIN organizations org ON org.uid = openings.company_uid
LEFT JOIN {{current_invoice_addresses}} address
       ON address.company_rid = org.legacy_ref AND address.developer_rid IS NULL
ANTI JOIN {{internal_accounts}} ON client_id = org.legacy_ref
WHERE fee.src = 'ledger' AND fee.trx_type = 'APAdjustment'
  AND fee.accounting_subtype = 'Service Fee'
GROUP BY ALL
