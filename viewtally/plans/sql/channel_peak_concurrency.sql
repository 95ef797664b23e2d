WITH covered AS (
    SELECT channel_id, user_id, first_event, unnest(range(
        date_trunc('minute', first_event),
        least(first_event + to_seconds(duration), TIMESTAMP '2017-09-07'),
        INTERVAL 1 MINUTE
    )) AS instant
    FROM views WHERE channel_id IS NOT NULL AND user_id IS NOT NULL AND duration > 0
),
audiences AS (
    SELECT channel_id, instant, count(DISTINCT user_id) AS n
    FROM covered WHERE instant >= first_event GROUP BY ALL
)
SELECT channel_id, instant::DATE AS day, max(n) AS peak_viewers,
    first(instant ORDER BY n DESC, instant) AS peak_at, sum(n)::BIGINT AS viewer_minutes
FROM audiences
GROUP BY ALL
