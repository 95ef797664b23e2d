WITH report AS (
    SELECT day || '_' || inventory_id AS id, day, inventory_id, count(*) AS started_views
    FROM views WHERE inventory_id IS NOT NULL GROUP BY day, inventory_id
)
SELECT *, count(*) OVER (PARTITION BY lookup) AS matches
FROM (
    SELECT 'by_key' AS lookup, * FROM report WHERE id = '2017-08-30_100000000'
    UNION ALL
    SELECT 'by_asset', * FROM report WHERE inventory_id = '100000001'
    UNION ALL
    SELECT 'by_time', * FROM report WHERE day BETWEEN DATE '2017-08-24' AND DATE '2017-08-30'
    UNION ALL
    SELECT 'by_filter', * FROM report WHERE started_views > 5
)
