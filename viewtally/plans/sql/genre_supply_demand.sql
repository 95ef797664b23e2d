WITH demand AS (
    SELECT week_end, category AS genre, count(*) AS views,
        count(*) / sum(count(*)) OVER (PARTITION BY week_end) AS view_share
    FROM views GROUP BY week_end, category
),
supply AS (
    SELECT genre, count(*) AS entries, count(*) / (SELECT count(*) FROM guide_entries) AS share
    FROM (
        SELECT unnest(list_distinct(list_transform(category, lambda c: c.value))) AS genre
        FROM guide_entries
    )
    GROUP BY genre
)
SELECT week_end, row_number() OVER (PARTITION BY week_end ORDER BY views DESC, genre)::INT AS rank,
    genre, views, view_share, coalesce(entries, 0) AS guide_count, coalesce(share, 0) AS guide_share
FROM demand LEFT JOIN supply USING (genre)
WHERE genre IS NOT NULL
QUALIFY rank <= 20
