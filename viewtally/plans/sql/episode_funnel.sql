WITH watched AS (
    SELECT title, season, episode, user_id, min(first_event) AS earliest,
        bool_or(finished) AS finished
    FROM views
    WHERE title IS NOT NULL AND season IS NOT NULL AND episode IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT title, season, episode, count(*) AS viewers, count(*) FILTER (finished) AS finishers,
    count(*) FILTER (went_on) AS continued, continued / viewers AS continue_rate
FROM (
    SELECT *, EXISTS (
        FROM views AS v
        WHERE v.title = w.title AND v.season = w.season AND v.user_id = w.user_id
            AND v.episode = w.episode + 1 AND v.first_event > w.earliest
    ) AS went_on
    FROM watched AS w
)
GROUP BY title, season, episode
