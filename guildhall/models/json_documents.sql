-- DuckDB accepts trailing commas and NaN; hand-made tests cover those.
WITH texts(origin, row_id, raw_text) AS (
    SELECT 'offer_terms', instance_id, offer_terms FROM offers
    UNION ALL
    SELECT 'locations', id, locations FROM opening_details WHERE src = 'qualification'
),
parsed AS (SELECT *, if(json_valid(raw_text), raw_text, NULL) AS text FROM texts),
objects AS (
    SELECT *, list_append(json_keys(text, '$..*'), json_keys(text)) AS key_lists FROM parsed
)
SELECT origin, row_id, raw_text,
       if(len([1 FOR keys IN key_lists IF list_unique(keys) < len(keys)]) > 0, NULL, text) AS doc
FROM objects
