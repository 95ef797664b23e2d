WITH favourites AS (
    SELECT user_id,
        first(tag_value ORDER BY n DESC, tag_value) FILTER (tag = 'category') AS top_genre,
        first(tag_value ORDER BY n DESC, tag_value) FILTER (tag = 'device') AS top_device
    FROM (
        SELECT user_id, tag, tag_value, count(*) AS n
        FROM tagged WHERE tag_value IS NOT NULL GROUP BY ALL
    )
    GROUP BY user_id
)
SELECT user_id, source_rows IS NOT NULL AS is_subscriber, tier,
    count(first_event) AS started_views, count(DISTINCT day)::INT AS active_days,
    coalesce(sum(seconds), 0)::BIGINT AS total_seconds,
    coalesce(count(*) FILTER (finished) / nullif(count(runtime), 0), 0) AS completion_ratio,
    top_genre, top_device, max(first_event) AS last_view_at
FROM views FULL JOIN users USING (user_id) LEFT JOIN favourites USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
