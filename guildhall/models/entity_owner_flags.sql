WITH owners AS (
    SELECT owner.id AS owner_id, owner.entity_id, owner.person_uid, owner.org_uid,
           entity.ae_cost_center,
           CASE entity.ae_type
               WHEN 'C' THEN 'Client'
               WHEN 'V' THEN if(entity.developer_rid IS NOT NULL, 'Freelancer',
                                if(entity.company_rid IS NOT NULL, 'Agency', 'Unknown'))
               ELSE 'Unknown'
           END AS subtype,
           (ifnull(owner.removed_ts, TIMESTAMP '9999-12-31'), owner.id) AS recency
    FROM account_records owner
    LEFT JOIN account_records entity ON entity.src = 'entity' AND entity.id = owner.entity_id
    WHERE owner.src = 'entity_owner'
)
SELECT * EXCLUDE (recency),
       count(*) OVER (PARTITION BY person_uid, subtype ORDER BY recency DESC) AS rn_fl,
       count(*) OVER (PARTITION BY org_uid ORDER BY recency DESC) AS rn_team,
       subtype <> 'Unknown' AND if(subtype = 'Freelancer', rn_fl, rn_team) = 1 AS is_latest
FROM owners
