SELECT source, genre, count(*) AS entries, all_entries, count(*) / all_entries AS share
FROM (
    SELECT 'assets' AS source, genre, count(*) OVER () AS all_entries FROM asset_metadata
    UNION ALL
    SELECT 'guide', unnest(list_distinct(list_transform(category, lambda c: c.value))),
        (SELECT count(*) FROM guide_entries)
    FROM guide_entries
)
WHERE genre IS NOT NULL
GROUP BY source, genre, all_entries
