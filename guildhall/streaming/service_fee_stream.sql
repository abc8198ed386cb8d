SELECT contract_id, first(service_fee_pct ORDER BY created_ts DESC, id DESC) AS service_fee_pct,
       max(created_ts) AS charged_ts, count(*) AS charge_count, ifnull(sum(amount), 0) AS fee_total
FROM {{contract_charges}}
GROUP BY contract_id
