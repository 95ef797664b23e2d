SELECT week_end,
    row_number() OVER (PARTITION BY week_end ORDER BY minutes_per_user DESC, channel_id)::INT
        AS rank,
    channel_id, channel_name, minutes_per_user
FROM (
    SELECT week_end, channel_id, sum(duration) / (60 * count(DISTINCT user_id)) AS minutes_per_user
    FROM views
    WHERE channel_id IS NOT NULL AND user_id IS NOT NULL AND duration IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN channels USING (channel_id)
QUALIFY rank <= 20
