SELECT user_id, first_event, inventory_id, title, action_type, duration, runtime
FROM views
WHERE finished AND action_type IN ('vod', 'svod', 'tvod')
