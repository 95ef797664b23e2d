WITH seen AS (SELECT DISTINCT week_end, user_id FROM views WHERE user_id IS NOT NULL),
states AS (
    SELECT week_end,
        CASE WHEN first_week IS NULL THEN 'lapsed' WHEN first_week = week_end THEN 'first_time'
             WHEN was_active THEN 'retained' ELSE 'returned' END AS state
    FROM (SELECT *, min(week_end) OVER (PARTITION BY user_id) AS first_week FROM seen)
    FULL JOIN (SELECT week_end + 7 AS week_end, user_id, true AS was_active FROM seen)
        USING (week_end, user_id)
)
SELECT week_end,
    count(*) FILTER (state != 'lapsed') AS active,
    count(*) FILTER (state = 'first_time') AS first_time,
    count(*) FILTER (state = 'retained') AS retained,
    count(*) FILTER (state = 'returned') AS returned,
    count(*) FILTER (state = 'lapsed') AS lapsed
FROM fridays LEFT JOIN states USING (week_end)
GROUP BY week_end
