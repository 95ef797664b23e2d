WITH ranked AS (
    SELECT week_end, title, count(*) AS views,
        row_number() OVER (PARTITION BY week_end ORDER BY count(*) DESC, title)::INT AS rank
    FROM views WHERE title IS NOT NULL GROUP BY week_end, title
)
SELECT now.week_end, now.rank, now.title, now.views, was.rank AS previous_rank,
    coalesce(was.views, 0) AS previous_views,
    row_number() OVER (PARTITION BY now.title ORDER BY now.week_end)::INT AS weeks_in_chart
FROM ranked AS now
LEFT JOIN ranked AS was ON was.title = now.title AND was.week_end = now.week_end - 7
WHERE now.rank <= 10
