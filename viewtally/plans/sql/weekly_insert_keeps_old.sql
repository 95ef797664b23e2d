SELECT saturday AS week_end, channel_id, count(*) AS started_views,
    count(DISTINCT user_id) AS viewers, run AS written_by
FROM (SELECT *, unnest(if(load_date <= DATE '2017-07-01', [1, 2], [2])) AS run FROM views)
WHERE channel_id IS NOT NULL
GROUP BY saturday, channel_id, run
QUALIFY run = min(run) OVER (PARTITION BY saturday, channel_id)
