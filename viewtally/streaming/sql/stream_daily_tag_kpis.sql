SELECT day, device, count(*) AS started_views, count(DISTINCT user_id) AS daily_active_users,
    count(*) FILTER (finished) AS completed_views, count(runtime) AS views_with_runtime,
    sum(seconds)::BIGINT AS total_seconds
FROM views
WHERE device IS NOT NULL
GROUP BY ALL
