SELECT day, coalesce(tier, 'unknown') AS tier, count(*) AS started_views,
    sum(seconds)::BIGINT AS total_seconds
FROM views LEFT JOIN users USING (user_id)
GROUP BY ALL
