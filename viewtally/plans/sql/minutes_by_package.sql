WITH offer(dimension, position, package) AS (
    VALUES ('tier', 1, 'T1'), ('tier', 2, 'T2'), ('tier', 3, 'T3'), ('addon', 1, 'None'),
        ('addon', 2, 'SPORT'), ('addon', 3, 'FILM'), ('addon', 4, 'SPORT & FILM')
),
held AS (
    SELECT week_end, unnest([coalesce(tier, 'T1'), coalesce(addon, 'None')]) AS package, watched
    FROM (
        SELECT week_end, user_id, sum(duration) AS watched
        FROM views WHERE user_id IS NOT NULL GROUP BY ALL
    )
    LEFT JOIN packages USING (user_id)
)
SELECT week_end, dimension, package, count(watched) AS viewers,
    coalesce(avg(watched) / 60, 0) AS minutes_per_user
FROM (SELECT *, unnest((SELECT list(DISTINCT week_end) FROM views)) AS week_end FROM offer)
LEFT JOIN held USING (week_end, package)
GROUP BY ALL
