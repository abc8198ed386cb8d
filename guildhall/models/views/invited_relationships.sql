SELECT invitee_type, top_level_org_uid AS client_company_uid,
       if(lower(invitee_type) = 'agency', org_uid, NULL) AS agency_uid,
       if(lower(invitee_type) = 'freelancer', person_uid, NULL) AS freelancer_uid,
       bool_or(relationship_type ILIKE 'legacy_byo') AS is_byo,
       bool_or(relationship_type ILIKE 'manage_and_pay') AS is_manage_and_pay,
       timestamp_ntz '1970-01-01' + INTERVAL 1 MILLISECOND * min(offer_created_ms) FILTER (
           -- The milliseconds of the years 1 to 9999.
           WHERE relationship_type ILIKE 'legacy_byo'
             AND offer_created_ms >= -62135596800000 AND offer_created_ms <= 253402300799999
       ) AS byo_ts
FROM {{invitation}}
JOIN (SELECT DISTINCT legacy_ref, top_level_org_uid FROM {{organizations}}) ON legacy_ref = company_rid
WHERE person_uid IS NOT NULL OR org_uid IS NOT NULL
GROUP BY 1, 2, 3, 4
