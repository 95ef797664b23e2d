SELECT week_end, genre, slot AS hour, replace(genre, '/', '-') || '-hour-of-day' AS series_id,
    coalesce(by_hour[slot], 0)::BIGINT AS views, coalesce(by_hour[slot], 0) / total AS share
FROM (
    SELECT week_end, category AS genre, count(*) AS total, histogram(hour) AS by_hour,
        unnest(range(24))::INT AS slot
    FROM views WHERE category IS NOT NULL GROUP BY week_end, category
)
