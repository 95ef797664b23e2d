SELECT week_end, action_type, count(*) AS started_views, count(DISTINCT user_id) AS viewers,
    coalesce(started_views / nullif(viewers, 0), 0) AS views_per_user
FROM views
GROUP BY week_end, action_type
