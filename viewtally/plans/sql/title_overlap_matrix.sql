WITH pools AS (
    SELECT title, user_id, count(*) OVER (PARTITION BY title) AS size
    FROM loyal WHERE title IN (SELECT title FROM tracked_titles)
)
SELECT a.title AS target, b.title AS candidate, b.size AS candidate_users,
    count(*) AS overlap_users, count(*) / b.size AS overlap_share
FROM pools AS a JOIN pools AS b USING (user_id)
WHERE a.title != b.title
GROUP BY a.title, b.title, b.size
