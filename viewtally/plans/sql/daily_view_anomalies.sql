WITH counts AS (
    SELECT action_type, day, count(first_event) AS n
    FROM (
        SELECT day, unnest((SELECT list(DISTINCT action_type) FROM views)) AS action_type FROM days
    )
    LEFT JOIN views USING (action_type, day)
    WHERE action_type IS NOT NULL
    GROUP BY ALL
)
SELECT now.action_type, now.day, now.n AS views, median(was.n) AS baseline,
    CASE WHEN now.n < 0.5 * baseline THEN 'drop' WHEN now.n > 1.5 * baseline THEN 'spike'
         ELSE 'normal' END AS flag
FROM counts AS now
JOIN counts AS was ON was.action_type = now.action_type AND now.day - was.day IN (7, 14, 21, 28)
WHERE now.day BETWEEN DATE '2017-04-29' AND DATE '2017-09-06'
GROUP BY now.action_type, now.day, now.n
