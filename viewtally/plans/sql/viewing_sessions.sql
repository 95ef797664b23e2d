WITH spans AS (
    SELECT user_id, title, first_event, greatest(seconds, 0) AS watched,
        first_event + to_seconds(watched) AS view_end
    FROM views WHERE user_id IS NOT NULL
),
marked AS (
    SELECT *, max(view_end) OVER (
        PARTITION BY user_id ORDER BY first_event RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ) AS latest_end
    FROM spans
),
placed AS (
    SELECT *, max(if(first_event <= latest_end + INTERVAL 1800 SECOND, NULL, first_event))
        OVER (PARTITION BY user_id ORDER BY first_event) AS session_start
    FROM marked
)
SELECT user_id, session_start, max(view_end) AS session_end, count(*) AS views,
    sum(watched)::BIGINT AS watched_seconds, count(DISTINCT title) AS titles
FROM placed
GROUP BY ALL
