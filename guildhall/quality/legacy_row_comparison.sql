SELECT company_rid, title, country,
       count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows,
       CASE 0
           WHEN old_rows - new_rows THEN 'same'
           WHEN new_rows THEN 'old_only'
           WHEN old_rows THEN 'new_only'
           ELSE 'count_differs'
       END AS verdict
FROM {{old_and_new_companies}}
GROUP BY company_rid, title, country
