WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY month, channel_id) AS size
    FROM (SELECT DISTINCT month, channel_id, user_id FROM views WHERE user_id IS NOT NULL)
)
SELECT month, a.channel_id AS channel_a, b.channel_id AS channel_b, a.size AS viewers_a,
    b.size AS viewers_b, count(*) AS shared_viewers,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences AS a JOIN audiences AS b USING (month, user_id)
WHERE a.channel_id < b.channel_id
GROUP BY month, a.channel_id, b.channel_id, a.size, b.size
