WITH scored AS (
    SELECT d.src, d.employer, d.pred_label, d.dollar_amount, d.opening_uid,
           post.company_uid AS post_company, post.is_fjp, CAST(post.created_ts AS DATE) AS post_date
    FROM opening_details d
    JOIN openings post ON post.uid = d.opening_uid
),
clients AS (SELECT uid, legacy_ref FROM organizations WHERE grain_name = 'client'),
owned AS (
    SELECT *, 'match.fjp_ltv' AS src_table_name
    FROM scored JOIN clients ON legacy_ref = employer
    WHERE src = 'match_score'
    UNION ALL
    SELECT *, 'cltvv2.openings'
    FROM scored JOIN clients ON uid = post_company
    WHERE src = 'value_score'
)
SELECT uid AS company_uid, legacy_ref AS client_id, opening_uid, post_date, is_fjp,
       quality_value, title AS quality_segment, src_table_name,
       row_number() OVER per_client AS row_rank
FROM owned
JOIN {{projected_segments}}
  ON if(src = 'match_score', pred_label = quality_value,
        min_value <= dollar_amount AND dollar_amount <= max_value)
WINDOW per_client AS (
    PARTITION BY uid
    ORDER BY is_fjp DESC NULLS FIRST, post_date, src_table_name, opening_uid, quality_value, title
)
