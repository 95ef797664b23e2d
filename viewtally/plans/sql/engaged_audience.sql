SELECT title, user_id, long_views, long_seconds FROM loyal
