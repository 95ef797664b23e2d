SELECT week_end, title, title_id,
    count(first_event) AS started_views,
    count(DISTINCT user_id) AS weekly_active_users,
    coalesce(sum(seconds), 0)::BIGINT AS total_seconds,
    coalesce(sum(seconds) / nullif(60 * count(DISTINCT user_id), 0), 0) AS minutes_per_user,
    coalesce(count(*) FILTER (finished) / nullif(count(DISTINCT user_id), 0), 0)
        AS completions_per_user,
    coalesce(count(*) FILTER (finished) / nullif(count(runtime), 0), 0) AS completion_ratio
FROM (SELECT *, unnest((SELECT list(week_end) FROM fridays)) AS week_end FROM tracked_titles)
LEFT JOIN views USING (week_end, title)
GROUP BY ALL
