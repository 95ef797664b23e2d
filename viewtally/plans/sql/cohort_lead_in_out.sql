WITH members AS (
    SELECT DISTINCT cohort, user_id FROM (SELECT unnest(addons) AS cohort, user_id FROM users)
), pools AS (
    SELECT 'lead_in' AS direction, title, user_id FROM loyal
    UNION ALL
    SELECT 'lead_out', title, user_id FROM views
    WHERE duration > 1800 AND title IS NOT NULL AND user_id IS NOT NULL AND day >= '2017-08-27'
    GROUP BY title, user_id HAVING count(*) > 2
)
SELECT cohort, direction, title, count(*) AS pool_users, count(is_member) AS overlap_users,
    overlap_users / pool_users AS overlap_share
FROM (SELECT * FROM (SELECT DISTINCT cohort FROM members), pools)
LEFT JOIN (SELECT *, true AS is_member FROM members) USING (cohort, user_id)
GROUP BY cohort, direction, title
