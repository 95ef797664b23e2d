SELECT action_type,
    row_number() OVER (PARTITION BY action_type ORDER BY count(*) DESC, genre)::INT AS rank,
    genre, count(*) AS views, count(*) / sum(count(*)) OVER (PARTITION BY action_type) AS share
FROM views JOIN asset_metadata USING (inventory_id)
WHERE action_type IN ('svod', 'tvod') AND genre != ''
    AND day BETWEEN DATE '2017-05-28' AND DATE '2017-06-26'
GROUP BY action_type, genre
QUALIFY rank <= 10
