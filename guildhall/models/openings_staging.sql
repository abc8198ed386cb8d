SELECT DISTINCT uid,
       coalesce(list_position(['BASIC', 'CONVERSATIONAL', 'FLUENT', 'NATIVE'],
                              wanted.english_proficiency), 0) AS derived_english_proficiency,
       wanted.onsite_type AS pref_onsite_type,
       place.latitude AS job_location_latitude, place.longitude AS job_location_longitude,
       place.metro_code AS job_postal_metro_code,
       post.status[1] || lower(post.status[2:]) AS derived_status,
       (
           SELECT max(c.status) FROM contracts c
           WHERE c.opening_uid = uid AND c.delivery_model IS DISTINCT FROM 'MICRO_PAYMENTS'
       ) AS assignment_status,
       is_ai_generated_post,
       direct_hire IS TRUE AS is_direct_hire
FROM {{flagged_openings}} post
LEFT JOIN opening_details wanted ON wanted.src = 'qualification' AND wanted.opening_uid = uid
LEFT JOIN {{opening_locations}} place ON place.qualification_id = wanted.id
WHERE is_published AND uid NOT IN (SELECT uid FROM {{ghost_posts}})
