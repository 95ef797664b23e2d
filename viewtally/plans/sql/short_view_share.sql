SELECT channel_id, hour, count(*) AS views, count(*) FILTER (duration < 180) AS short_views,
    short_views / count(*) AS short_share,
    count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (duration >= 180) AS zapping_viewers
FROM views
WHERE channel_id IS NOT NULL AND duration IS NOT NULL
GROUP BY channel_id, hour
