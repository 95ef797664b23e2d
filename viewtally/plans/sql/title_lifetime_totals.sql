SELECT title, title_id, count(first_event) AS lifetime_views,
    floor(coalesce(sum(seconds), 0) / 60)::BIGINT AS lifetime_minutes
FROM tracked_titles LEFT JOIN (FROM views WHERE day <= DATE '2017-09-01') USING (title)
GROUP BY ALL
