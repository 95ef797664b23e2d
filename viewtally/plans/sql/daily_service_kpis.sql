WITH figures AS (
    SELECT day,
        count(first_event) AS started_views,
        count(DISTINCT user_id) AS daily_active_users,
        coalesce(sum(seconds), 0) / 60 AS total_minutes,
        coalesce(total_minutes / nullif(daily_active_users, 0), 0) AS minutes_per_user,
        count(*) FILTER (finished) AS completed_views,
        count(runtime) AS views_with_runtime,
        coalesce(completed_views / nullif(daily_active_users, 0), 0) AS completions_per_user,
        histogram(hour) AS by_hour
    FROM days LEFT JOIN views USING (day)
    GROUP BY day
)
SELECT figures.* EXCLUDE (by_hour),
    list_transform(range(24), lambda h: coalesce(by_hour[h::INT], 0)::BIGINT) AS hour_of_day,
    weekly_active_users, hibernation, new_users, total_users
FROM figures JOIN daily_churn USING (day) JOIN daily_growth USING (day)
