WITH history AS (FROM views WHERE day < DATE '2017-08-24'),
quiet AS (
    SELECT user_id FROM history WHERE day >= DATE '2017-08-17'
    EXCEPT
    SELECT user_id FROM views WHERE day BETWEEN DATE '2017-08-24' AND DATE '2017-08-30'
),
favourites AS (
    SELECT user_id, title AS top_title FROM history WHERE title IS NOT NULL GROUP BY user_id, title
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, title) = 1
)
SELECT user_id, max(first_event) AS last_view_at, count(*) AS started_views, top_title, tier
FROM quiet JOIN history USING (user_id)
LEFT JOIN favourites USING (user_id)
LEFT JOIN users USING (user_id)
GROUP BY ALL
