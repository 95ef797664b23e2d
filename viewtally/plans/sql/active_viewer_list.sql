SELECT week_end, user_id, count(*) AS started_views, count(DISTINCT day)::INT AS active_days
FROM views
WHERE user_id IS NOT NULL
GROUP BY ALL
