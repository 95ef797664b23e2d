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
lists(section, tag, metric, size) AS (
    VALUES
        ('action-type-overview', 'action_type', 'listed minutes', 10),
        ('genre-by-viewtime', 'category', 'minutes', 20),
        ('genre-by-completion-ratio', 'category', 'completion', 20),
        ('genre-by-user-viewtime', 'category', 'user minutes', 20),
        ('genre-overview', 'category', 'views', 20),
        ('channel-by-views', 'channel_name', 'views', 20),
        ('channel-by-viewtime', 'channel_name', 'minutes', 20),
        ('channel-by-completion-ratio', 'channel_name', 'completion', 20),
        ('channel-by-user-viewtime', 'channel_name', 'user minutes', 20)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY section ORDER BY score DESC, label)::INT AS position
    FROM (
        SELECT section, metric, label,
            CASE metric WHEN 'views' THEN n WHEN 'completion' THEN completion
                WHEN 'user minutes' THEN user_minutes ELSE seconds END AS score,
            size
        FROM figures JOIN lists USING (tag)
    )
    WHERE score IS NOT NULL
    QUALIFY position <= size
),
slots AS (
    SELECT 'hour-of-day' AS section, hour + 1 AS position, hour::TEXT AS label FROM hours
    UNION ALL
    SELECT 'day-of-week', number, name FROM weekdays
),
viewers AS (
    SELECT count(*) FILTER (finished) AS finished, sum(seconds) / 7 AS daily
    FROM week WHERE user_id IS NOT NULL GROUP BY user_id
),
bands AS (
    SELECT 'user-by-complete-views' AS section,
        if(finished < 5, 5, least(finished // 10 * 10 + 10, 70)) AS edge,
        if(edge > 60, 'more than 60', edge::TEXT) AS label
    FROM viewers WHERE finished > 0
    UNION ALL
    SELECT 'user-by-viewtime',
        if(daily < 3600, 1, least(floor(daily / 7200)::BIGINT * 2 + 2, 22)) AS edge,
        if(edge > 20, 'more than 20 h', edge || ' h')
    FROM viewers
),
entries AS (
    SELECT section, position, label,
        coalesce(CASE metric
            WHEN 'views' THEN score / (SELECT count(*) FROM week)
            WHEN 'minutes'
                THEN floor(score / 60) / (SELECT nullif(floor(sum(seconds) / 60), 0) FROM week)
            WHEN 'listed minutes' THEN floor(score / 60)
                / nullif(sum(floor(score / 60)) OVER (PARTITION BY section), 0)
            ELSE score END, 0) AS value
    FROM ranked
    UNION ALL
    SELECT section, position, label, coalesce(count(total) / max(total), 0)
    FROM slots LEFT JOIN (
        SELECT unnest([hour::TEXT, strftime(day, '%a')]) AS label, count(*) OVER () AS total
        FROM week
    ) USING (label)
    GROUP BY ALL
    UNION ALL
    SELECT section, row_number() OVER (PARTITION BY section ORDER BY edge)::INT, label, count(*)
    FROM bands GROUP BY section, edge, label
),
offer(dimension, position, package) AS (
    VALUES ('tier', 1, 'T1'), ('tier', 2, 'T2'), ('tier', 3, 'T3'), ('addon', 1, 'None'),
        ('addon', 2, 'SPORT'), ('addon', 3, 'FILM'), ('addon', 4, 'SPORT & FILM')
),
held AS (
    SELECT unnest([coalesce(tier, 'T1'), coalesce(addon, 'None')]) AS package, watched
    FROM (SELECT user_id, sum(duration) AS watched FROM week WHERE user_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN packages USING (user_id)
),
crosstab AS (
    SELECT if(len(addons) = 0, 'None', array_to_string(addons, ' & ')) AS label,
        histogram(tier) AS by_tier, count(*) AS size
    FROM users WHERE tier IS NOT NULL GROUP BY ALL
)
SELECT section, position, label, if(section = 'genre-overview', 'views', NULL) AS series, value
FROM entries
UNION ALL
SELECT section, position, label, 'titles', coalesce((
    SELECT avg(if(list_contains(list_transform(category, lambda c: c.value), label), 1, 0))
    FROM guide_entries
), 0)
FROM entries WHERE section = 'genre-overview'
UNION ALL
SELECT if(dimension = 'tier', 'basic', 'premium') || '-package-user-viewing-time',
    position, package, NULL, coalesce(avg(watched) / 60, 0)
FROM offer LEFT JOIN held USING (package)
WHERE EXISTS (FROM week)
GROUP BY ALL
UNION ALL
SELECT 'user-package-overview', position, label, tier, coalesce(by_tier[tier], 0)
FROM (
    SELECT *, row_number() OVER (ORDER BY size DESC, label)::INT AS position,
        unnest(['T1', 'T2', 'T3']) AS tier
    FROM crosstab
)
