WITH addresses AS (
    SELECT origin, country, md5(concat(country, '~!~', state, '~!~', city)) AS code
    FROM (
        SELECT 'person' AS origin, country, state, city FROM persons
        UNION ALL
        SELECT 'organization', country, state, city FROM organizations
        UNION ALL
        SELECT 'invoice', country, state, city FROM account_records WHERE src = 'invoice_address'
    )
)
SELECT origin, country, count(*) AS address_count, count(lookup_code) AS matched_count,
       count(DISTINCT code) - count(DISTINCT lookup_code) AS unmatched_hashes
FROM addresses
LEFT JOIN (SELECT DISTINCT lookup_code FROM lookups WHERE src = 'geo_map') ON lookup_code = code
GROUP BY ALL
