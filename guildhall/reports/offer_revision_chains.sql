WITH RECURSIVE families(instance_id, root, steps) AS (
    SELECT offer.instance_id, offer.instance_id, 0
    FROM offers offer
    ANTI JOIN offers earlier ON earlier.instance_id = offer.previous_instance_id
    UNION ALL
    SELECT offers.instance_id, root, steps + 1
    FROM families JOIN offers ON previous_instance_id = families.instance_id
)
SELECT instance_id AS offer_id, root AS root_offer_id, steps AS revision_number,
       nullif(count(root) OVER (PARTITION BY root), 0) AS family_size, root IS NULL AS in_loop
FROM offers
LEFT JOIN families USING (instance_id)
