SELECT * EXCLUDE (by_hour),
    list_transform(range(24), lambda h: coalesce(by_hour[h::INT], 0)::BIGINT) AS hour_of_day
FROM (
    SELECT tag, day, tag_value,
        replace(
            lower(regexp_replace(translate(tag_value, '()', ''), '^\s+|\s+$', '', 'g')), ' ', '-'
        ) AS slug,
        count(*) AS started_views,
        count(DISTINCT user_id) AS daily_active_users,
        count(*) FILTER (finished) AS completed_views,
        count(runtime) AS views_with_runtime,
        sum(seconds)::BIGINT AS total_seconds,
        histogram(hour) AS by_hour
    FROM tagged
    WHERE tag != 'channel_name' AND tag_value IS NOT NULL
    GROUP BY tag, day, tag_value
)
