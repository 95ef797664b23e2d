SELECT week_end,
    row_number() OVER (
        PARTITION BY week_end ORDER BY count(*) DESC, inventory_id, channel_name
    )::INT AS rank,
    inventory_id, channel_name AS provider, a.title, count(*) AS views
FROM views LEFT JOIN asset_metadata AS a USING (inventory_id)
WHERE inventory_id IS NOT NULL AND action_type IN ('vod', 'svod', 'tvod')
GROUP BY week_end, inventory_id, channel_name, a.title
QUALIFY rank <= 20
