WITH events AS (
    SELECT *, epoch_us(loaded_at) - epoch_us(ts) AS delay
    FROM (
        SELECT src, ts, loaded_at FROM account_events
        UNION ALL
        SELECT 'offer_events', ts, loaded_at FROM offer_events
    )
)
SELECT src AS source_name, CAST(date_trunc('month', loaded_at) AS DATE) AS load_month,
       count(*) AS row_count, count(*) - count(ts) AS undated_rows,
       count(*) FILTER (delay > 3600000000) AS late_hour_rows,
       count(*) FILTER (delay > 86400000000) AS late_day_rows,
       CAST(floor(max(delay) * 0.000001) AS BIGINT) AS max_delay_seconds,
       max(loaded_at) AS newest_loaded_at
FROM events
GROUP BY ALL
