WITH neighbours AS (
    SELECT *, lead(title) OVER in_order AS next_title, lead(first_event) OVER in_order AS next_start
    FROM (
        SELECT DISTINCT user_id, first_event, title
        FROM views WHERE user_id IS NOT NULL AND title IS NOT NULL
    )
    WINDOW in_order AS (PARTITION BY user_id ORDER BY first_event, title)
)
SELECT title AS from_title, next_title AS to_title, count(*) AS moves,
    count(DISTINCT user_id) AS viewers, count(*) / sum(count(*)) OVER (PARTITION BY title) AS share
FROM neighbours
WHERE next_title != title AND next_start <= first_event + INTERVAL 7200 SECOND
GROUP BY title, next_title
