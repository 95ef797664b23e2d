WITH pools AS (
    SELECT title, user_id,
        user_id IN (SELECT user_id FROM loyal WHERE title = 'Crowns of Ulvermere') AS in_target
    FROM views
    WHERE duration > 1800 AND user_id IS NOT NULL AND day >= DATE '2017-08-27'
    GROUP BY title, user_id
    HAVING count(*) > 2
)
SELECT title, count(user_id) AS pool_users, count(*) FILTER (in_target) AS overlap_users,
    coalesce(overlap_users / nullif(pool_users, 0), 0) AS overlap_share
FROM tracked_titles LEFT JOIN pools USING (title)
WHERE title != 'Crowns of Ulvermere'
GROUP BY title
