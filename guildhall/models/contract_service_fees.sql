SELECT contract_id, coalesce(charged_fee, agreed_fee) AS service_fee_percent
FROM {{charged_and_agreed_fees}}
