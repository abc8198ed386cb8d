SELECT *
FROM (
    SELECT uid, 'amount' AS column_name, amount AS raw_text FROM openings
    UNION ALL
    SELECT uid, 'max_amount', max_amount FROM openings
)
WHERE NOT regexp_full_match(raw_text, ' *([+-]?[0-9]{1,30}(\.[0-9]+)?)? *')
