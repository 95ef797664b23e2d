WITH week AS (FROM views WHERE day BETWEEN DATE '2017-08-24' AND DATE '2017-08-30'),
lifetime AS (
    SELECT title,
        count(first_event)::DOUBLE AS "total-started-views",
        floor(coalesce(sum(seconds), 0) / 60) AS "total-viewing-time"
    FROM tracked_titles LEFT JOIN (FROM views WHERE day <= DATE '2017-09-01') USING (title)
    GROUP BY title
),
figures AS (
    SELECT title,
        count(DISTINCT user_id)::DOUBLE AS "weekly-active-user",
        coalesce(sum(seconds) / nullif(60 * count(DISTINCT user_id), 0), 0) AS "viewing-time",
        coalesce(count(*) FILTER (finished) / nullif(count(runtime), 0), 0) AS "content-completion"
    FROM tracked_titles LEFT JOIN week USING (title)
    GROUP BY title
),
slots AS (
    SELECT 'hour-of-day' AS section, hour + 1 AS position, hour::TEXT AS label FROM hours
    UNION ALL
    SELECT 'day-of-week', number, name FROM weekdays
),
starts AS (
    SELECT title, unnest([hour::TEXT, strftime(day, '%a')]) AS label,
        count(*) OVER (PARTITION BY title) AS total
    FROM week
),
entries AS (
    SELECT title, section, 1 AS position, NULL::TEXT AS label, value
    FROM (
        UNPIVOT (FROM lifetime JOIN figures USING (title))
        ON COLUMNS(* EXCLUDE (title)) INTO NAME section VALUE value
    )
    UNION ALL
    SELECT title, section, position, label, coalesce(count(total) / max(total), 0)
    FROM (SELECT title, unnest((SELECT list(label) FROM slots)) AS label FROM tracked_titles)
    JOIN slots USING (label)
    LEFT JOIN starts USING (title, label)
    GROUP BY ALL
    UNION ALL
    SELECT title, 'device-type',
        row_number() OVER (PARTITION BY title ORDER BY count(*) DESC, device)::INT AS position,
        device, count(*)
    FROM week WHERE device IS NOT NULL
    GROUP BY title, device
    QUALIFY position <= 10
)
SELECT title, title_id, section, position, label, value
FROM entries JOIN tracked_titles USING (title)
