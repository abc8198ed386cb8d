WITH charges AS (
    SELECT *,
           row_number() OVER (PARTITION BY contract_id ORDER BY created_ts, id) AS place,
           row_number() OVER (PARTITION BY contract_id, service_fee_pct ORDER BY created_ts, id)
               AS place_among_equals
    FROM {{contract_charges}}
    WHERE created_ts IS NOT NULL
)
SELECT contract_id, CAST(row_number() OVER periods AS INTEGER) AS period_number, service_fee_pct,
       lag(service_fee_pct) OVER periods AS previous_fee_pct,
       min(created_ts) AS first_charge_ts, max(created_ts) AS last_charge_ts,
       count(*) AS charge_count, ifnull(sum(amount), 0) AS fee_total
FROM charges
GROUP BY contract_id, service_fee_pct, place - place_among_equals
WINDOW periods AS (PARTITION BY contract_id ORDER BY min(place))
