WITH cells AS (
    SELECT is_old, company_rid,
           unnest(['title', 'country']) AS column_name, unnest([title, country]) AS cell
    FROM {{old_and_new_companies}}
)
SELECT column_name,
       CASE
           WHEN later.is_old IS NULL THEN 'missing_in_new'
           WHEN earlier.is_old IS NULL THEN 'missing_in_old'
           WHEN earlier.cell IS NULL THEN if(later.cell IS NULL, 'both_null', 'null_in_old')
           WHEN later.cell IS NULL THEN 'null_in_new'
           ELSE if(earlier.cell = later.cell, 'equal', 'different')
       END AS outcome,
       count(*) AS row_count
FROM (FROM cells WHERE is_old) earlier
FULL JOIN (FROM cells WHERE NOT is_old) later USING (company_rid, column_name)
GROUP BY ALL
