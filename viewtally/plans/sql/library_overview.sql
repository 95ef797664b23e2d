SELECT 'channel-number' AS section, count(*) AS value FROM tracked_channels
UNION ALL
SELECT 'genre-number', count(DISTINCT category) FROM views
