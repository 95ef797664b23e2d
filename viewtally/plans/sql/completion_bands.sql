SELECT week_end, row_number() OVER (PARTITION BY week_end ORDER BY edge)::INT AS rank,
    if(edge > 60, 'more than 60', edge::TEXT) AS label, count(*) AS viewers
FROM (
    SELECT week_end, if(count(*) < 5, 5, least(count(*) // 10 * 10 + 10, 70)) AS edge
    FROM views WHERE finished AND user_id IS NOT NULL GROUP BY week_end, user_id
)
GROUP BY week_end, edge
