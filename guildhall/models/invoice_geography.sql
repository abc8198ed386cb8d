SELECT company_rid AS client_id, developer_rid AS freelancer_id, region_name, country_code,
       country_name, state_code, state_name, ifnull(city_name, city) AS city_name,
       postal_code, street
FROM {{current_invoice_addresses}}
LEFT JOIN lookups
       ON src = 'geo_map' AND lookup_code = md5(concat(country, '~!~', state, '~!~', city))
