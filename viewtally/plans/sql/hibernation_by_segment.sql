WITH members AS (
    SELECT DISTINCT week_end, tag, tag_value, user_id
    FROM tagged
    WHERE tag IN ('action_type', 'category', 'channel_id', 'device')
        AND tag_value IS NOT NULL AND user_id IS NOT NULL
)
SELECT week_end, tag AS dimension, tag_value AS segment, count(*) AS previous_viewers,
    count(*) FILTER (stayed IS NULL) AS lapsed, count(*) FILTER (active IS NULL) AS left_service,
    lapsed / previous_viewers AS hibernation
FROM (SELECT * REPLACE (week_end + 7 AS week_end) FROM members)
LEFT JOIN (SELECT *, true AS stayed FROM members) USING (week_end, tag, tag_value, user_id)
LEFT JOIN (SELECT DISTINCT week_end, user_id, true AS active FROM views) USING (week_end, user_id)
WHERE week_end <= DATE '2017-09-01'
GROUP BY week_end, tag, tag_value
