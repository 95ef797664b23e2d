SELECT user_id, first_event, inventory_id, duration, coalesce(tier, 'T1') AS tier,
    coalesce(addon, 'None') AS addon
FROM views LEFT JOIN packages USING (user_id)
