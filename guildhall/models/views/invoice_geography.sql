SELECT company_rid AS client_id, developer_rid AS freelancer_id, region_name, country_code,
       country_name, state_code, state_name, coalesce(city_name, city) AS city_name, postal_code,
       street
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY company_rid, developer_rid ORDER BY created_ts DESC NULLS FIRST, id DESC
    ) AS place
    FROM {{invoice_address}}
    WHERE removed_ts IS NULL
)
LEFT JOIN {{geo_map}} ON lookup_code = md5(array_join(array(country, state, city), '~!~', ''))
WHERE place = 1
