WITH tracked AS (SELECT DISTINCT channel_id FROM tracked_channels),
lifetime AS (
    SELECT channel_id, count(first_event) AS lifetime_views,
        floor(coalesce(sum(seconds), 0) / 60)::BIGINT AS lifetime_minutes
    FROM tracked LEFT JOIN (FROM views WHERE day <= DATE '2017-09-02') USING (channel_id)
    GROUP BY channel_id
),
week AS (
    SELECT channel_id,
        count(DISTINCT user_id) AS weekly_active_users,
        coalesce(sum(seconds) / nullif(60 * count(DISTINCT user_id), 0), 0) AS minutes_per_user,
        coalesce(count(*) FILTER (finished) / nullif(count(runtime), 0), 0) AS completion_ratio,
        histogram(hour) AS by_hour,
        histogram(isodow(day)) AS by_weekday
    FROM tracked
    LEFT JOIN (FROM views WHERE day BETWEEN DATE '2017-06-21' AND DATE '2017-06-27')
        USING (channel_id)
    GROUP BY channel_id
)
SELECT * EXCLUDE (by_hour, by_weekday),
    list_transform(range(24), lambda h: coalesce(by_hour[h::INT], 0)::BIGINT) AS hour_of_day,
    list_transform(range(1, 8), lambda d: coalesce(by_weekday[d], 0)::BIGINT) AS day_of_week
FROM lifetime JOIN week USING (channel_id)
