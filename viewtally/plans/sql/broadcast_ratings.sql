WITH live AS (
    SELECT channel_id, user_id, first_event, first_event + to_seconds(duration) AS view_end
    FROM views WHERE action_type = 'live' AND user_id IS NOT NULL AND duration > 0
)
SELECT entry_id, g.channel_id, count(DISTINCT user_id) AS viewers,
    coalesce(sum(epoch_us(least(view_end, ends_at)) - epoch_us(greatest(first_event, starts_at)))
        FILTER (user_id IS NOT NULL), 0) / 1e6 AS watched_seconds,
    watched_seconds / ((epoch_us(ends_at) - epoch_us(starts_at)) / 1e6) AS average_audience
FROM guide_entries AS g
LEFT JOIN live ON live.channel_id = g.channel_id AND first_event < ends_at AND view_end > starts_at
WHERE g.channel_id IS NOT NULL AND starts_at < ends_at
GROUP BY entry_id, g.channel_id, starts_at, ends_at
