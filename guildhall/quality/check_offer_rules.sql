SELECT instance_id AS offer_id, 'modified_before_created' AS rule_name
FROM offers
WHERE modified_ts < created_ts
UNION
SELECT instance_id, 'event_before_created'
FROM offers JOIN offer_events ON offer_instance_id = instance_id AND ts < created_ts
UNION
SELECT instance_id, 'accepted_without_terms'
FROM offers ANTI JOIN contract_details ON src = 'term' AND id = offers.term_id
WHERE lower(state) = 'accepted'
UNION
SELECT instance_id, 'state_behind_events'
FROM offers JOIN {{offer_response_events}} ON offer_instance_id = instance_id
WHERE lower(offers.state) = 'active'
UNION
SELECT this.instance_id, 'next_not_mirrored'
FROM offers this
LEFT JOIN offers successor ON successor.instance_id = this.next_instance_id
WHERE this.next_instance_id IS NOT NULL
  AND successor.previous_instance_id IS DISTINCT FROM this.instance_id
