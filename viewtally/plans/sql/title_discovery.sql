WITH week AS (FROM views WHERE day BETWEEN DATE '2017-08-24' AND DATE '2017-08-30'),
figures AS (
    SELECT tag, tag_value AS label, count(*) AS n, sum(seconds) AS seconds,
        CASE WHEN count(*) FILTER (finished) > 100
             THEN count(*) FILTER (finished) / count(runtime) END AS completion,
        sum(duration) FILTER (user_id IS NOT NULL)
            / (60 * count(DISTINCT user_id) FILTER (duration IS NOT NULL)) AS user_minutes
    FROM tagged
    WHERE tag_value IS NOT NULL AND day BETWEEN DATE '2017-08-24' AND DATE '2017-08-30'
    GROUP BY ALL
),
overview AS (
    SELECT title,
        (SELECT count(*) FROM views AS v WHERE v.title = t.title AND day <= DATE '2017-09-01')
            AS lifetime,
        (SELECT coalesce(count(*) FILTER (finished) / nullif(count(runtime), 0), 0)
         FROM week AS v WHERE v.title = t.title) AS completion
    FROM tracked_titles AS t
),
candidates(board, label, score, value, lifetime_views) AS (
    SELECT 'most-popular', title, lifetime::DOUBLE, lifetime::DOUBLE, lifetime FROM overview
    UNION ALL
    SELECT 'popular-low', title, -completion, completion, lifetime
    FROM overview WHERE completion > 0.01 AND completion < 0.3 AND lifetime > 5000
    UNION ALL
    SELECT 'niche-high', title, -completion, completion, lifetime
    FROM overview WHERE completion > 0.8 AND lifetime < 5000
    UNION ALL
    SELECT 'all-time', title, sum(seconds), floor(sum(seconds) / 60), NULL
    FROM views GROUP BY title, channel_id
    UNION ALL
    SELECT 'midnight', title, count(*), count(*), NULL
    FROM week WHERE hour IN (22, 23, 0) GROUP BY title
    UNION ALL
    SELECT replace(tag, 'category', 'genre') || unnest(['-completion', '-viewtime']), label,
        unnest([completion, user_minutes]), unnest([completion, user_minutes]), NULL
    FROM figures WHERE tag IN ('title', 'category')
    UNION ALL
    SELECT 'top-' || category, title, count(*), count(*), NULL
    FROM views
    WHERE category IN ('drama', 'comedy', 'kids')
        AND day BETWEEN DATE '2017-07-31' AND DATE '2017-08-29'
    GROUP BY category, title, channel_name, channel_id
)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY score DESC, label)::INT AS position,
    label, value, lifetime_views
FROM candidates
WHERE label IS NOT NULL AND score IS NOT NULL
QUALIFY position <= if(board = 'all-time', 20, 10)
