SELECT contract_id, charged_fee, min(agreed_fee) AS lowest_agreed_fee,
       max(agreed_fee) AS highest_agreed_fee
FROM {{charged_and_agreed_fees}}
GROUP BY contract_id, charged_fee
HAVING bool_and(agreed_fee <> charged_fee)
