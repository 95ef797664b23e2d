WITH figures AS (
    SELECT week_end, tag, tag_value, count(*)::DOUBLE AS views, sum(seconds)::DOUBLE AS minutes,
        CASE WHEN count(*) FILTER (finished) > 100
             THEN count(*) FILTER (finished) / count(runtime) END AS completion,
        sum(duration) FILTER (user_id IS NOT NULL)
            / (60 * count(DISTINCT user_id) FILTER (duration IS NOT NULL)) AS user_minutes
    FROM tagged
    WHERE tag_value IS NOT NULL AND tag IN ('channel_name', 'category', 'title', 'device', 'city')
    GROUP BY ALL
),
totals AS (
    SELECT week_end, count(*) AS all_views, floor(sum(seconds) / 60) AS all_minutes
    FROM views GROUP BY week_end
)
SELECT week_end, tag, metric,
    row_number() OVER (PARTITION BY week_end, tag, metric ORDER BY score DESC, tag_value)::INT
        AS rank,
    tag_value,
    if(metric = 'minutes', floor(score / 60), score) AS value,
    CASE metric WHEN 'views' THEN value / all_views
        WHEN 'minutes' THEN coalesce(value / nullif(all_minutes, 0), 0) END AS share
FROM (UNPIVOT figures ON views, minutes, completion, user_minutes INTO NAME metric VALUE score)
JOIN totals USING (week_end)
QUALIFY rank <= 20
