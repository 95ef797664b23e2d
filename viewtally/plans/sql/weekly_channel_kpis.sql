WITH grid AS (
    SELECT DISTINCT channel_id,
        unnest((SELECT list(day) FROM days WHERE isodow(day) = 6)) AS saturday
    FROM tracked_channels
),
figures AS (
    SELECT saturday, channel_id,
        count(first_event)::DOUBLE AS "started-views",
        count(DISTINCT user_id)::DOUBLE AS "weekly-active-user",
        coalesce(sum(seconds), 0)::DOUBLE AS "total-seconds",
        coalesce(sum(seconds) / nullif(60 * count(DISTINCT user_id), 0), 0) AS "viewing-time",
        coalesce(count(*) FILTER (finished) / nullif(count(DISTINCT user_id), 0), 0)
            AS "complete-views",
        coalesce(count(*) FILTER (finished) / nullif(count(runtime), 0), 0) AS "content-completion"
    FROM grid LEFT JOIN views USING (saturday, channel_id)
    GROUP BY ALL
),
counts AS (
    SELECT saturday, channel_id, 'top-programs' AS section, title AS label, channel_name,
        count(*) AS n
    FROM views WHERE title IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT saturday, channel_id, 'top-genres', category, NULL, count(*)
    FROM views WHERE category IS NOT NULL GROUP BY ALL
)
SELECT saturday AS week_end, channel_id, section,
    row_number() OVER (
        PARTITION BY saturday, channel_id, section ORDER BY n DESC, label, channel_name
    )::INT AS position,
    label, channel_name, if(section = 'top-programs', n, n / "started-views") AS value
FROM counts JOIN figures USING (saturday, channel_id)
QUALIFY position <= 10
UNION ALL
SELECT saturday, channel_id, section, 1, NULL, NULL, value
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (saturday, channel_id)) INTO NAME section VALUE value)
