WITH posts AS (
    SELECT *,
           is_premium IS TRUE AND EXISTS (
               FROM opening_details
               WHERE opening_uid = uid AND src = 'ad_status' AND ad_status = 'ACTIVE'
           ) AS is_featured,
           (
               SELECT count(DISTINCT job_application_uid) FROM opening_details
               WHERE opening_uid = uid AND src = 'proposal'
           ) AS applications
    FROM {{flagged_openings}}
)
SELECT group_uid, is_featured, is_ai_generated_post, count(*) AS opening_count,
       CAST(sum(applications) AS BIGINT) AS application_count,
       count(*) FILTER (is_hired) AS hired_count, avg(CAST(is_hired AS INTEGER)) AS hire_rate
FROM posts
GROUP BY ALL
