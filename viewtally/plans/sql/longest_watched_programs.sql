SELECT week_end,
    row_number() OVER (PARTITION BY week_end ORDER BY sum(seconds) DESC, title, channel_id)::INT
        AS rank,
    title, channel_id, sum(seconds)::BIGINT AS total_seconds,
    floor(sum(seconds) / 60)::BIGINT AS minutes
FROM views
WHERE title IS NOT NULL
GROUP BY week_end, title, channel_id
QUALIFY rank <= 10
