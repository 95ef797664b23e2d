SELECT week_end, count(*) AS started_views, count(DISTINCT user_id) AS viewers,
    sum(seconds) / 60 AS total_minutes,
    coalesce(total_minutes / nullif(viewers, 0), 0) AS minutes_per_user,
    coalesce(started_views / nullif(viewers, 0), 0) AS views_per_user,
    count(*) FILTER (finished) AS completed_views,
    count(runtime) AS views_with_runtime,
    coalesce(completed_views / nullif(viewers, 0), 0) AS completions_per_user,
    coalesce(completed_views / nullif(views_with_runtime, 0), 0) AS completion_ratio
FROM views
GROUP BY week_end
