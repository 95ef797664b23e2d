SELECT day, channel_id, count(*) AS started_views, count(DISTINCT user_id) AS viewers,
    sum(seconds)::BIGINT AS total_seconds,
    if(day IN (SELECT day FROM views WHERE load_date > DATE '2017-06-30'), 2, 1) AS written_by
FROM views
WHERE channel_id IS NOT NULL
GROUP BY day, channel_id
