SELECT *
FROM (
    SELECT username, membership_category, bought.created_ts AS update_ts,
           date(effective_date) AS effective_on,
           row_number() OVER (
               PARTITION BY username
               ORDER BY membership_fee DESC NULLS FIRST, bought.created_ts DESC NULLS FIRST,
                        bought.id DESC, membership_category NULLS LAST
           ) AS place
    FROM {{subscription}} bought
    JOIN {{membership}} plan ON plan.id = product_id AND plan.title != 'Connects'
    JOIN {{user}} account ON account.id = user_id AND username NOT ILIKE '%invalid'
    WHERE expiry_date IS NULL OR date(expiry_date) > {{as_of}}
)
WHERE place = 1
