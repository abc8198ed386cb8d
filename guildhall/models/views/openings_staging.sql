-- The hash comes second in the array only if the text is exactly one JSON value.
WITH sealed AS (
    SELECT *, try_parse_json('[' || locations || ',' || xxhash64(locations) || ']') AS parsed
    FROM {{qualification}}
),
first_places AS (
    SELECT *, try_variant_get(parsed, '$[0][0][0]', 'string') AS area_type,
           try_variant_get(parsed, '$[0][0][1]') AS named_id,
           CASE WHEN try_variant_get(parsed, '$[1]', 'bigint') = xxhash64(locations)
                 AND (schema_of_variant(named_id) = 'BIGINT'
                      OR schema_of_variant(named_id) = 'STRING' AND string(named_id) RLIKE r'^\d+\z')
                THEN try_cast(named_id AS bigint) END AS area_id
    FROM sealed
),
places AS (
    SELECT 'POSTAL_CODE' AS kind, id, latitude, longitude, city_id FROM {{postal_code}}
    UNION ALL SELECT 'AREA', id, latitude, longitude, NULL FROM {{area}}
    UNION ALL SELECT 'CITY', id, latitude, longitude, NULL FROM {{city}}
),
requirements AS (
    SELECT DISTINCT opening_uid AS uid, onsite_type AS pref_onsite_type,
           CASE english_proficiency WHEN 'BASIC' THEN 1 WHEN 'CONVERSATIONAL' THEN 2
                                    WHEN 'FLUENT' THEN 3 WHEN 'NATIVE' THEN 4 END AS english_level,
           places.latitude AS job_location_latitude, places.longitude AS job_location_longitude,
           metro_code AS job_postal_metro_code
    FROM first_places
    LEFT JOIN places ON kind = area_type AND places.id = area_id
    LEFT JOIN {{city}} city ON city.id = city_id
),
hires AS (
    SELECT opening_uid AS uid, max(status) AS assignment_status, true AS is_hired
    FROM {{contracts}} WHERE delivery_model IS DISTINCT FROM 'MICRO_PAYMENTS' GROUP BY 1
),
opt_ins AS (
    SELECT DISTINCT opening_uid AS uid, true AS has_opted_in
    FROM {{annotation}} WHERE field_name ILIKE 'optInDescriptionAIv2' AND field_value ILIKE 'yes'
),
prices AS (
    SELECT opening_uid AS uid, max(struct(created_ts, id, price)).price AS latest_price
    FROM {{ad_price}} GROUP BY 1
),
activations AS (
    SELECT opening_uid AS uid, min(created_ts) AS first_active
    FROM {{ad_status}} WHERE ad_status = 'ACTIVE' GROUP BY 1
)
SELECT *, coalesce(english_level, 0) AS derived_english_proficiency,
       has_opted_in IS TRUE AS is_ai_generated_post, direct_hire IS TRUE AS is_direct_hire,
       initcap(status) AS derived_status,
       if(is_premium, CAST(latest_price AS decimal(34, 8)), NULL) AS featured_job_price,
       if(is_premium, first_active, NULL) AS job_featured_ts,
       try_cast(regexp_substr(trim(amount), r'^[+-]?\d{1,30}(\.\d+)?\z') AS decimal(38, 2))
           AS derived_amount,
       try_cast(regexp_substr(trim(max_amount), r'^[+-]?\d{1,30}(\.\d+)?\z') AS decimal(38, 2))
           AS derived_max_amount,
       CASE job_type WHEN 'FIXED_PRICE' THEN 'Fixed' WHEN 'HOURLY' THEN 'Hourly' END AS derived_type,
       CASE contractor_tier WHEN 'ENTRY_LEVEL' THEN 1 WHEN 'INTERMEDIATE' THEN 2
                            WHEN 'EXPERT' THEN 3 END AS derived_contractor_tier,
       CASE engagement_type WHEN 'FULL_TIME' THEN 1 WHEN 'PART_TIME' THEN 2
                            WHEN 'AS_NEEDED' THEN 4 ELSE 0 END AS derived_engagement_type
FROM {{openings.*}}
LEFT JOIN hires USING (uid)
LEFT JOIN opt_ins USING (uid)
LEFT JOIN prices USING (uid)
LEFT JOIN activations USING (uid)
LEFT JOIN requirements USING (uid)
WHERE status IN ('CANCELLED', 'FILLED', 'REQUESTED')
  AND CASE WHEN site_source = 'micro_payments' THEN off_the_network IS FALSE
           WHEN site_source IN ('direct_hire', 'fls-direct-contract')
                THEN is_hidden IS FALSE OR is_hired IS TRUE
           ELSE true END
