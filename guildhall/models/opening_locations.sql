WITH parsed AS (
    SELECT id, opening_uid, doc
    FROM opening_details
    JOIN {{json_documents}} ON origin = 'locations' AND row_id = id
),
named AS (
    SELECT id AS qualification_id, opening_uid,
           if(json_type(doc, '$[0][0]') = 'VARCHAR', doc ->> '$[0][0]', NULL) AS area_type,
           if(regexp_full_match(CAST(json_extract(doc, '$[0][1]') AS VARCHAR), '-?[0-9]+|"[0-9]+"'),
              TRY_CAST(doc ->> '$[0][1]' AS BIGINT), NULL) AS area_id,
           if(json_type(doc, '$[0][2]') = 'VARCHAR', doc ->> '$[0][2]', NULL) AS area_name
    FROM parsed
),
places AS (SELECT * FROM lookups WHERE src IN ('postal_code', 'area', 'city'))
SELECT named.*, places.latitude, places.longitude, city.metro_code
FROM named
LEFT JOIN places ON upper(places.src) = area_type AND places.id = area_id
LEFT JOIN lookups city
       ON city.src = 'city' AND city.id = if(places.src = 'postal_code', places.city_id, NULL)
