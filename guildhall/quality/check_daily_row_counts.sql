WITH loads AS (SELECT src, CAST(loaded_at AS DATE) AS load_date FROM account_events),
calendar AS (
    SELECT src,
           CAST(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS DATE)
               AS load_date
    FROM loads
    GROUP BY src
),
daily AS (
    SELECT src, load_date, count(loads.src) AS row_count
    FROM calendar LEFT JOIN loads USING (src, load_date)
    GROUP BY ALL
),
weekly AS (
    SELECT *, if(count(*) OVER week = 7, CAST(sum(row_count) OVER week AS BIGINT), NULL)
                  AS prior_week_rows
    FROM daily
    WINDOW week AS (PARTITION BY src ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *,
       CASE
           WHEN prior_week_rows IS NULL THEN 'no_history'
           WHEN 14 * row_count < prior_week_rows THEN 'low'
           WHEN 7 * row_count > 2 * prior_week_rows THEN 'high'
           ELSE 'ok'
       END AS verdict
FROM weekly
