WITH week AS (FROM views WHERE day BETWEEN DATE '2017-06-21' AND DATE '2017-06-27'),
figures AS (
    SELECT tag, tag_value AS label, count(*) AS n, sum(seconds) AS seconds,
        CASE WHEN count(*) FILTER (finished) > 100
             THEN count(*) FILTER (finished) / count(runtime) END AS completion,
        sum(duration) FILTER (user_id IS NOT NULL)
            / (60 * count(DISTINCT user_id) FILTER (duration IS NOT NULL)) AS user_minutes
    FROM tagged
    WHERE tag_value IS NOT NULL AND day BETWEEN DATE '2017-06-21' AND DATE '2017-06-27'
    GROUP BY ALL
),
overview AS (
    SELECT DISTINCT channel_id,
        (SELECT count(*) FROM views AS v
         WHERE v.channel_id = t.channel_id AND day <= DATE '2017-09-02') AS lifetime,
        (SELECT coalesce(count(*) FILTER (finished) / nullif(count(runtime), 0), 0)
         FROM week AS v WHERE v.channel_id = t.channel_id) AS completion
    FROM tracked_channels AS t
),
candidates(board, label, channel_id, own_name, score, value) AS (
    SELECT 'popular-low', channel_id, channel_id, NULL::TEXT, -completion, completion
    FROM overview WHERE completion < 0.32 AND lifetime > 100000
    UNION ALL
    SELECT 'high-completion', channel_id, channel_id, NULL, -completion, completion
    FROM overview WHERE completion > 0.55
    UNION ALL
    SELECT 'all-time', title, channel_id, NULL, sum(seconds), floor(sum(seconds) / 60)
    FROM views GROUP BY title, channel_id
    UNION ALL
    SELECT 'midnight', title, first(channel_id ORDER BY n DESC, channel_id), NULL, sum(n), sum(n)
    FROM (SELECT title, channel_id, count(*) AS n FROM week WHERE hour IN (22, 23, 0) GROUP BY ALL)
    GROUP BY title
    UNION ALL
    SELECT if(tag = 'category', 'genre', 'channel') || unnest(['-completion', '-viewtime']), label,
        if(tag = 'channel_id', label, NULL), NULL,
        unnest([completion, user_minutes]), unnest([completion, user_minutes])
    FROM figures WHERE tag IN ('channel_id', 'category')
    UNION ALL
    SELECT 'top-' || category, title, channel_id, channel_name, count(*), count(*)
    FROM views
    WHERE category IN ('kids', 'drama', 'comedy', 'crime', 'football')
        AND day BETWEEN DATE '2017-05-28' AND DATE '2017-06-26'
    GROUP BY category, title, channel_name, channel_id
)
SELECT board,
    row_number() OVER (PARTITION BY board ORDER BY score DESC, label, channel_id, own_name)::INT
        AS position,
    label, channel_id, coalesce(own_name, channel_name) AS channel_name, value
FROM candidates LEFT JOIN channels USING (channel_id)
WHERE label IS NOT NULL AND score IS NOT NULL
QUALIFY position <= if(board = 'all-time', 20, 10) OR board IN ('popular-low', 'high-completion')
