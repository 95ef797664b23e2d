SELECT day, title, count(*) AS started_views, count(DISTINCT user_id) AS viewers,
    sum(seconds)::BIGINT AS total_seconds
FROM views
WHERE title IS NOT NULL AND (user_id IS NULL OR user_id IN (SELECT user_id FROM users))
GROUP BY day, title
