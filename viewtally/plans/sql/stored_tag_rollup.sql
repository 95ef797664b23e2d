WITH months AS (
    SELECT month, device, count(*) AS started_views, sum(seconds)::BIGINT AS total_seconds,
        coalesce(count(*) FILTER (finished) / nullif(count(runtime), 0), 0) AS completion_ratio,
        histogram(hour) AS by_hour
    FROM views GROUP BY ALL
),
audiences AS (
    SELECT month, device, sum(n)::BIGINT AS viewer_days, max(n) AS peak_daily_users
    FROM (SELECT month, device, day, count(DISTINCT user_id) AS n FROM views GROUP BY ALL)
    GROUP BY ALL
)
SELECT month, device, started_views, total_seconds, completion_ratio,
    list_transform(range(24), lambda h: coalesce(by_hour[h::INT], 0)::BIGINT) AS hour_of_day,
    viewer_days, peak_daily_users
FROM months JOIN audiences USING (month, device)
