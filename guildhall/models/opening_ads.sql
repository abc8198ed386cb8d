SELECT uid, is_premium,
       (
           SELECT CAST(price AS DECIMAL(34, 8)) FROM opening_details d
           WHERE is_premium AND opening_uid = uid AND src = 'ad_price'
           ORDER BY d.created_ts DESC, id DESC
           LIMIT 1
       ) AS featured_job_price,
       (
           SELECT min(d.created_ts) FROM opening_details d
           WHERE is_premium AND opening_uid = uid AND src = 'ad_status' AND ad_status = 'ACTIVE'
       ) AS job_featured_ts
FROM openings
