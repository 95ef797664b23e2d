SELECT user_id, first_event, inventory_id, title, channel_id, action_type, duration
FROM views
WHERE duration < 180
