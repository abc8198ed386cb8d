SELECT term.contract_id, booking.id, booking.created_ts, booking.service_fee_pct, booking.amount
FROM contract_details booking
JOIN contract_details term ON term.src = 'term' AND term.id = booking.term_id
WHERE booking.src = 'ledger'
  AND booking.trx_type = 'APAdjustment'
  AND booking.accounting_subtype = 'Service Fee'
  AND booking.service_fee_pct IS NOT NULL
  AND term.contract_id IS NOT NULL
