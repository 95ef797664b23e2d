WITH figures AS (
    SELECT day,
        count(first_event)::DOUBLE AS "started-views",
        count(DISTINCT user_id)::DOUBLE AS "daily-active-user",
        coalesce(sum(seconds) / nullif(60 * count(DISTINCT user_id), 0), 0) AS "viewing-time",
        coalesce(count(*) FILTER (finished) / nullif(count(DISTINCT user_id), 0), 0)
            AS "complete-views",
        coalesce(count(*) FILTER (finished) / nullif(count(runtime), 0), 0) AS "content-completion",
        any_value(hibernation) AS "user-hibernation",
        any_value(new_users)::DOUBLE AS "new-user",
        any_value(total_users)::DOUBLE AS "unique-user"
    FROM daily_churn JOIN daily_growth USING (day) LEFT JOIN views USING (day)
    GROUP BY day
),
counts AS (
    SELECT day, 'top-programs' AS section, title AS label, channel_name, channel_id, count(*) AS n
    FROM views WHERE title IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT day, 'views-by-action', action_type, NULL, NULL, count(*) FROM views GROUP BY ALL
    UNION ALL
    SELECT day, 'top-genres', category, NULL, NULL, count(*)
    FROM views WHERE category IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT day, 'top-channels', channel_name, NULL, NULL, count(*)
    FROM views WHERE channel_name IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY day, section ORDER BY n DESC, label, channel_name, channel_id
    )::INT AS position
    FROM counts
    QUALIFY position <= 10 OR section = 'views-by-action'
)
SELECT day, section, position, label, channel_name, channel_id,
    CASE section WHEN 'top-programs' THEN n ELSE n / "started-views" END AS value
FROM ranked JOIN figures USING (day)
UNION ALL
SELECT day, section, 1, NULL, NULL, NULL, value
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (day)) INTO NAME section VALUE value)
