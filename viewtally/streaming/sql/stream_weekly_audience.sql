SELECT day, weekly_active_users, previous_users, lapsed_users, hibernation
FROM daily_churn
WHERE weekly_active_users + previous_users > 0
