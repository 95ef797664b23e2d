SELECT user_id, title, live.first_event AS live_at, min(later.first_event) AS caught_up_at
FROM views AS live JOIN views AS later USING (user_id, title)
WHERE live.action_type = 'live' AND later.action_type IN ('vod', 'svod', 'tvod')
    AND later.first_event > live.first_event
    AND later.first_event <= live.first_event + INTERVAL 604800 SECOND
GROUP BY ALL
