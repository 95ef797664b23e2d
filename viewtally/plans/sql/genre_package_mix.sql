WITH cells AS (
    SELECT genre, tier,
        (SELECT count(DISTINCT user_id) FROM views JOIN users AS u USING (user_id)
         WHERE category = cell.genre AND u.tier = cell.tier) AS audience,
        (SELECT count(*) FROM users AS u WHERE u.tier = cell.tier) AS base
    FROM (
        SELECT DISTINCT category AS genre, unnest(['T1', 'T2', 'T3']) AS tier
        FROM views WHERE category IS NOT NULL
    ) AS cell
)
SELECT genre, tier, audience, base - audience AS others,
    coalesce(audience / nullif(sum(audience) OVER in_genre, 0), 0) AS audience_share,
    coalesce((base - audience) / nullif(sum(base - audience) OVER in_genre, 0), 0) AS others_share
FROM cells
WINDOW in_genre AS (PARTITION BY genre)
