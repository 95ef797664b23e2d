SELECT day, new_users, total_users FROM daily_growth WHERE day < DATE '2017-09-07'
