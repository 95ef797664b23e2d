SELECT concat(1 - grouping(action_type), 1 - grouping(device), 1 - grouping(category)) AS level,
    action_type, device, category, count(*) AS started_views, count(DISTINCT user_id) AS viewers,
    sum(seconds)::BIGINT AS total_seconds,
    coalesce(count(*) FILTER (finished) / nullif(count(runtime), 0), 0) AS completion_ratio
FROM views
GROUP BY CUBE (action_type, device, category)
HAVING count(*) > 0
