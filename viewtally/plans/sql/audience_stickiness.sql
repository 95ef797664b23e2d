WITH seen AS (
    SELECT d.day, user_id, bool_or(v.day = d.day) AS today, bool_or(v.day < d.day) AS earlier
    FROM days AS d
    JOIN (SELECT DISTINCT day, user_id FROM views WHERE user_id IS NOT NULL) AS v
        ON v.day BETWEEN d.day - 30 AND d.day
    GROUP BY ALL
)
SELECT day, count(*) FILTER (today) AS daily_viewers, count(*) FILTER (earlier) AS month_viewers,
    count(*) FILTER (today AND earlier) AS returning_viewers,
    coalesce(returning_viewers / nullif(month_viewers, 0), 0) AS stickiness
FROM days LEFT JOIN seen USING (day)
WHERE day < DATE '2017-09-07'
GROUP BY day
