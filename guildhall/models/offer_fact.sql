SELECT instance_id AS offer_id, term.contract_id, post.company_uid,
       post.direct_hire IS TRUE AS is_direct_hire,
       lower(offers.state) AS offer_status_name, reason.title AS offer_reason_name,
       (SELECT max(ts) FROM {{offer_response_events}} WHERE offer_instance_id = instance_id)
           AS offer_response_ts,
       EXISTS (FROM offer_events e WHERE offer_instance_id = instance_id AND e.state = 'ACTIVE')
           AS is_visible_offer,
       job_type_name, hourly_rate, bid_amount, weekly_payment_amount
FROM offers
JOIN {{offer_amounts}} USING (instance_id)
LEFT JOIN openings post ON post.uid = job_posting_uid
LEFT JOIN contract_details term ON term.src = 'term' AND term.id = offers.term_id
LEFT JOIN lookups reason ON reason.src = 'reason' AND reason.id = termination_reason_id
