SELECT day, count(first_event) AS started_views, count(DISTINCT user_id) AS daily_active_users,
    weekly_active_users, if(day <= DATE '2017-06-15', 1, 2) AS attempt
FROM daily_churn LEFT JOIN views USING (day)
GROUP BY day, weekly_active_users
