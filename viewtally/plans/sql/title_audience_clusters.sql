WITH RECURSIVE pools AS (
    SELECT title, user_id, count(*) OVER (PARTITION BY title) AS size FROM loyal
),
links AS (
    SELECT a.title AS here, b.title AS there
    FROM pools AS a JOIN pools AS b USING (user_id)
    GROUP BY a.title, b.title, a.size, b.size
    HAVING count(*) >= 2 AND 5 * count(*) >= a.size + b.size - count(*)
),
reachable(title, other) AS (
    SELECT DISTINCT title, title FROM pools
    UNION
    SELECT title, there FROM reachable JOIN links ON other = here
)
SELECT title, min(other) AS cluster, count(*) AS cluster_size FROM reachable GROUP BY title
