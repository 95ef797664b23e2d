SELECT week_end, row_number() OVER (PARTITION BY week_end ORDER BY edge)::INT AS rank,
    if(edge > 20, 'more than 20 h', edge || ' h') AS label, count(*) AS viewers
FROM (
    SELECT week_end, sum(seconds) / least(7, DATE '2017-09-07' - (week_end - 6)) AS daily,
        if(daily < 3600, 1, least(floor(daily / 7200)::BIGINT * 2 + 2, 22)) AS edge
    FROM views WHERE user_id IS NOT NULL GROUP BY week_end, user_id
)
GROUP BY week_end, edge
