SELECT day, weekly_active_users, previous_users, lapsed_users, hibernation
FROM daily_churn
WHERE day < DATE '2017-09-07'
