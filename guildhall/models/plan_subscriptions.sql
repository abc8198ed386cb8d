SELECT bought.id, bought.user_id, bought.created_ts, membership_category, membership_fee,
       CAST(effective_date AS DATE) AS effective_on,
       ifnull(CAST(expiry_date AS DATE), DATE 'infinity') AS expires_on
FROM account_records bought
JOIN lookups plan ON plan.src = 'membership' AND plan.id = bought.product_id
WHERE bought.src = 'subscription' AND plan.title <> 'Connects'
