-- The cleaned inputs that every job's plain SQL starts from.
WITH views AS (
    SELECT *,
        first_event::DATE AS day,
        hour(first_event)::INT AS hour,
        strftime(first_event, '%Y-%m') AS month,
        first_event::DATE + ((12 - isodow(first_event)) % 7)::INT AS week_end,
        first_event::DATE + ((13 - isodow(first_event)) % 7)::INT AS saturday,
        coalesce(duration, 0) AS seconds,
        coalesce(duration > 0.9 * runtime, false) AS finished
    FROM interactions
    WHERE first_event >= TIMESTAMP '2017-04-01' AND first_event < TIMESTAMP '2017-09-07'
),
days AS (SELECT DATE '2017-04-01' + n::INT AS day FROM range(160) AS t(n)),
fridays AS (SELECT day AS week_end FROM days WHERE isodow(day) = 5),
hours AS (SELECT n::INT AS hour FROM range(24) AS t(n)),
weekdays AS (SELECT DISTINCT isodow(day)::INT AS number, strftime(day, '%a') AS name FROM days),
tiers AS (SELECT n::INT AS number, 'T' || n AS tier FROM range(1, 4) AS t(n)),
users AS (
    SELECT user_id,
        min(first_activity) AS first_activity,
        max(basic_package) FILTER (basic_package IN ('T1', 'T2', 'T3')) AS tier,
        list_sort(list_distinct(flatten(list(coalesce(additional_package, []))))) AS addons,
        count(*) AS source_rows
    FROM subscribers
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
packages AS (
    SELECT user_id,
        CASE WHEN bool_or(contains(code, 'T3')) THEN 'T3'
             WHEN bool_or(contains(code, 'T2')) THEN 'T2' ELSE 'T1' END AS tier,
        CASE WHEN bool_or(sport) AND bool_or(film) THEN 'SPORT & FILM'
             WHEN bool_or(sport) THEN 'SPORT'
             WHEN bool_or(film) THEN 'FILM' ELSE 'None' END AS addon,
        count(*) AS line_count
    FROM (
        SELECT split_part(line, ';', 1) AS user_id,
            split_part(line, ';', 2) AS code,
            contains(code, 'SPORT') AND NOT contains(code, 'SPORT_B') AS sport,
            contains(code, 'FILM') AS film
        FROM package_lines
        WHERE len(string_split(line, ';')) = 2
    )
    GROUP BY user_id
),
channels AS (
    SELECT fields[4] AS channel_id, arg_max(fields[2], line_no) AS channel_name,
        count(*) AS line_count
    FROM (
        SELECT line_no,
            string_split(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), ';') AS fields
        FROM channel_lines
    )
    WHERE len(fields) >= 4
    GROUP BY ALL
),
-- Every view once under each tag; value is null where the view lacks the tag.
tagged AS (
    SELECT day, hour, week_end, user_id, duration, seconds, runtime, finished,
        unnest(['action_type', 'category', 'channel_id', 'channel_name', 'city', 'device', 'title'])
            AS tag,
        unnest([action_type, category, channel_id, channel_name, city, device, title]) AS tag_value
    FROM views
),
loyal AS (
    SELECT title, user_id, count(*) AS long_views, sum(duration)::BIGINT AS long_seconds
    FROM views
    WHERE duration > 1800 AND title IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 3
),
daily_churn AS (
    SELECT days.day,
        count(*) FILTER (in_week) AS weekly_active_users,
        count(*) FILTER (in_week_before) AS previous_users,
        count(*) FILTER (in_week_before AND NOT in_week) AS lapsed_users,
        coalesce(lapsed_users / nullif(previous_users, 0), 0) AS hibernation
    FROM days
    LEFT JOIN (
        SELECT d.day, v.user_id,
            bool_or(v.day >= d.day - 6) AS in_week, bool_or(v.day <= d.day - 7) AS in_week_before
        FROM days AS d
        JOIN (SELECT DISTINCT day, user_id FROM views WHERE user_id IS NOT NULL) AS v
            ON v.day BETWEEN d.day - 13 AND d.day
        GROUP BY ALL
    ) USING (day)
    GROUP BY days.day
),
daily_growth AS (
    SELECT day,
        count(*) FILTER (first_activity::DATE >= day - 6) AS new_users,
        count(user_id) AS total_users
    FROM days LEFT JOIN users ON first_activity::DATE <= day
    GROUP BY day
)
