SELECT week_end, row_number() OVER (PARTITION BY week_end ORDER BY sum(n) DESC, title)::INT AS rank,
    title, first(channel_id ORDER BY n DESC, channel_id) AS channel_id, sum(n)::BIGINT AS views
FROM (
    SELECT week_end, title, channel_id, count(*) AS n
    FROM views WHERE title IS NOT NULL AND hour IN (22, 23, 0) GROUP BY ALL
)
GROUP BY week_end, title
QUALIFY rank <= 10
