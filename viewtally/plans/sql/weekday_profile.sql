SELECT week_end, number - 1 AS weekday, name AS label, count(first_event) AS views,
    count(first_event) / sum(count(first_event)) OVER (PARTITION BY week_end) AS share
FROM (SELECT *, unnest((SELECT list(DISTINCT week_end) FROM views)) AS week_end FROM weekdays)
LEFT JOIN (SELECT *, isodow(day) AS number FROM views) USING (week_end, number)
GROUP BY week_end, number, name
