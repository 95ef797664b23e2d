SELECT title, user_id, list_sort(list(first_event))[4] AS qualified_at, count(*) AS long_views
FROM views
WHERE duration > 1800 AND title IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 3
