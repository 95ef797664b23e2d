SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, title)::INT AS rank,
    title, n AS views
FROM (
    SELECT date_trunc('hour', first_event) AS hour_start, title, count(*) AS n
    FROM views WHERE title IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 10
