SELECT day, count(*) AS views, count(DISTINCT user_id) AS viewers,
    sum(seconds)::BIGINT AS total_seconds
FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM views)
GROUP BY day
