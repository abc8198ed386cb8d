SELECT quality_value, title, min_value, max_value
FROM lookups
WHERE (src, recipient_table) = ('quality_segment', 'client_dim')
  AND recipient_column = 'projected_client_quality_segment'
