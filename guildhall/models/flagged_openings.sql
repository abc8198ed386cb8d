SELECT *,
       EXISTS (
           FROM contracts c
           WHERE c.opening_uid = uid AND c.delivery_model IS DISTINCT FROM 'MICRO_PAYMENTS'
       ) AS is_hired,
       EXISTS (
           FROM opening_details d
           WHERE d.opening_uid = uid AND d.src = 'annotation'
             AND lower(field_name) = 'optindescriptionaiv2' AND lower(field_value) = 'yes'
       ) AS is_ai_generated_post,
       status IN ('CANCELLED', 'FILLED', 'REQUESTED') AS is_published
FROM openings
