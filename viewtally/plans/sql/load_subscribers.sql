SELECT user_id, first_activity, tier, addons, source_rows FROM users
