SELECT lookup, missing_key, count(*) AS views, min(day) AS first_seen
FROM (
    SELECT 'subscribers' AS lookup, user_id AS missing_key, day
    FROM views ANTI JOIN subscribers USING (user_id)
    UNION ALL
    SELECT 'asset_metadata', inventory_id, day
    FROM views ANTI JOIN asset_metadata USING (inventory_id)
    WHERE action_type IN ('vod', 'svod', 'tvod')
    UNION ALL
    SELECT 'tracked_channels', channel_id, day
    FROM views ANTI JOIN tracked_channels USING (channel_id)
    UNION ALL
    SELECT 'tracked_titles', title, day FROM views ANTI JOIN tracked_titles USING (title)
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
