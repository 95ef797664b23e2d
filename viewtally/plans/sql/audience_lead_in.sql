SELECT title, count(*) AS pool_users,
    count(*) FILTER (user_id IN (SELECT user_id FROM loyal WHERE title = 'Crowns of Ulvermere'))
        AS overlap_users,
    count(*) FILTER (user_id IN (SELECT user_id FROM loyal WHERE title = 'Crowns of Ulvermere'))
        / count(*) AS overlap_share
FROM loyal
WHERE title != 'Crowns of Ulvermere'
GROUP BY title
