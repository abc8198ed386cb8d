SELECT id AS score_id, opening_uid, dollar_amount, count(max_value) AS segment_count,
       min(quality_value) AS lowest_segment, max(quality_value) AS highest_segment
FROM opening_details
LEFT JOIN {{projected_segments}} ON min_value <= dollar_amount AND dollar_amount <= max_value
WHERE src = 'value_score'
GROUP BY ALL
HAVING segment_count <> 1
