WITH delays AS (
    SELECT instance_id, CAST(date_trunc('month', created_ts) AS DATE) AS offer_month,
           delivery_model, max(epoch_us(ts) - epoch_us(created_ts)) // 1000000 AS delay
    FROM offers
    LEFT JOIN {{offer_response_events}} ON offer_instance_id = instance_id AND ts >= created_ts
    WHERE created_ts IS NOT NULL
    GROUP BY ALL
)
SELECT offer_month, delivery_model, count(*) AS offer_count, count(delay) AS responded_count,
       list(delay ORDER BY delay)[(count(delay) + 1) // 2] AS median_seconds,
       list(delay ORDER BY delay)[(9 * count(delay) + 9) // 10] AS p90_seconds
FROM delays
GROUP BY offer_month, delivery_model
