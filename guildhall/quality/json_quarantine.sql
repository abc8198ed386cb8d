SELECT origin, row_id, if(doc IS NULL, 'invalid_json', 'wrong_shape') AS problem, raw_text
FROM {{json_documents}}
WHERE raw_text <> ''
  AND (json_type(doc) IS DISTINCT FROM if(origin = 'locations', 'ARRAY', 'OBJECT')
       OR origin = 'locations' AND len([n FOR n IN json_array_length(doc, '$[*]') IF n <> 3]) > 0)
