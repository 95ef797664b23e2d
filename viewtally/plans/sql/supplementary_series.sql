WITH week AS (FROM views WHERE day BETWEEN DATE '2017-06-21' AND DATE '2017-06-27'),
genres AS (
    SELECT category, count(*) AS total, histogram(hour) AS by_hour, unnest(range(24))::INT AS slot
    FROM week WHERE category IN ('kids', 'drama', 'comedy', 'crime', 'football')
    GROUP BY category
),
engagement AS (
    SELECT channel_id, sum(duration) / (60 * count(DISTINCT user_id)) AS minutes
    FROM week WHERE channel_id IS NOT NULL AND user_id IS NOT NULL AND duration IS NOT NULL
    GROUP BY channel_id
)
SELECT category || '-hour-of-day' AS section, slot + 1 AS position, slot::TEXT AS label,
    coalesce(by_hour[slot], 0)::BIGINT AS views, coalesce(by_hour[slot], 0) / total AS value
FROM genres
UNION ALL
SELECT 'top-channel-by-user-viewtime',
    row_number() OVER (ORDER BY minutes DESC, channel_id)::INT AS position,
    coalesce(channel_name, channel_id), NULL, minutes
FROM engagement LEFT JOIN channels USING (channel_id)
QUALIFY position <= 20
UNION ALL
SELECT 'users-by-action',
    row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, action_type)::INT,
    action_type, count(*), count(DISTINCT user_id)
FROM week GROUP BY action_type
