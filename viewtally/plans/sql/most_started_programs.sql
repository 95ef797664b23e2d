SELECT week_end,
    row_number() OVER (
        PARTITION BY week_end ORDER BY count(*) DESC, title, channel_name, channel_id
    )::INT AS rank,
    title, channel_name, channel_id, count(*) AS views
FROM views
WHERE title IS NOT NULL
GROUP BY week_end, title, channel_name, channel_id
QUALIFY rank <= 10
