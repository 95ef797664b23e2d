SELECT user_id, first_event, inventory_id, title, action_type, duration
FROM views JOIN users USING (user_id)
WHERE first_activity >= TIMESTAMP '2017-04-01' AND first_activity < TIMESTAMP '2017-09-07'
