SELECT week_end,
    row_number() OVER (PARTITION BY week_end ORDER BY count(*) DESC, action_type)::INT AS rank,
    action_type, count(*) AS views, count(*) / sum(count(*)) OVER (PARTITION BY week_end) AS share
FROM views
GROUP BY week_end, action_type
