WITH latest AS (SELECT * FROM {{entity_owner_flags}} WHERE is_latest)
SELECT instance_id AS offer_id, client.entity_id AS client_entity_id,
       CASE vendor_type
           WHEN 'FREELANCER' THEN freelancer.entity_id
           WHEN 'AGENCY' THEN agency.entity_id
       END AS vendor_entity_id,
       client_entity_id IS NOT NULL AND vendor_entity_id IS NOT NULL AS is_billable
FROM offers
LEFT JOIN latest client ON client.subtype = 'Client' AND client.org_uid = client_team_id
LEFT JOIN latest agency ON agency.subtype = 'Agency' AND agency.org_uid = vendor_team_id
LEFT JOIN latest freelancer
       ON freelancer.subtype = 'Freelancer' AND freelancer.person_uid = vendor_person_id
