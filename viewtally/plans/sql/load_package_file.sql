SELECT user_id, tier, addon, line_count FROM packages
