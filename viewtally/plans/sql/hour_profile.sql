SELECT week_end, hour, count(first_event) AS views,
    count(first_event) / sum(count(first_event)) OVER (PARTITION BY week_end) AS share
FROM (SELECT hour, unnest((SELECT list(DISTINCT week_end) FROM views)) AS week_end FROM hours)
LEFT JOIN views USING (week_end, hour)
GROUP BY week_end, hour
