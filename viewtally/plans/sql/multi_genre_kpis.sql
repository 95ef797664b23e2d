WITH listed AS (
    SELECT user_id, seconds,
        if(category LIKE '[%]', string_split(category[2:-2], ','), [category]) AS names
    FROM views
)
SELECT genre, count(*) AS views, count(DISTINCT user_id) AS viewers,
    sum(seconds)::BIGINT AS total_seconds, count(*) / (SELECT count(*) FROM listed) AS view_share
FROM (
    SELECT *, unnest(list_distinct(list_transform(names, lambda name: trim(name, ' ')))) AS genre
    FROM listed
)
WHERE genre != ''
GROUP BY genre
