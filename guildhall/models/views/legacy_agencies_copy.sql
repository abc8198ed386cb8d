SELECT id AS `Record_ID#`, * EXCEPT (id) FROM {{agency.*}}
