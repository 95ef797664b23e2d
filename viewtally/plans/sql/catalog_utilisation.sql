WITH assets AS (
    SELECT genre, count(first_event) AS n,
        sum(count(first_event)) OVER (PARTITION BY genre) AS total,
        sum(count(first_event)) OVER (
            PARTITION BY genre ORDER BY count(first_event) DESC, inventory_id
        ) AS so_far
    FROM asset_metadata LEFT JOIN views USING (inventory_id)
    WHERE genre != ''
    GROUP BY genre, inventory_id
)
SELECT genre, count(*) AS assets, count(*) FILTER (n > 0) AS viewed_assets, sum(n)::BIGINT AS views,
    count(*) FILTER (so_far - n < 0.8 * total) AS assets_for_80
FROM assets
GROUP BY genre
