SELECT CAST(date_trunc('month', created_ts) AS DATE) AS post_month, job_type,
       count(*) AS opening_count,
       count(*) FILTER (uid IN (SELECT opening_uid FROM opening_details WHERE src = 'proposal'))
           AS with_proposal,
       count(*) FILTER (uid IN (SELECT job_posting_uid FROM offers)) AS with_offer,
       count(*) FILTER (uid IN (
           SELECT job_posting_uid
           FROM offers JOIN offer_events e ON offer_instance_id = instance_id
           WHERE e.state = 'ACCEPTED'
       )) AS with_acceptance,
       count(*) FILTER (is_hired) AS with_contract
FROM {{flagged_openings}}
WHERE is_published
GROUP BY post_month, job_type
