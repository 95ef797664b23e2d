SELECT user_id, day AS last_active_day, day + 7 AS alert_day,
    lead(day) OVER (PARTITION BY user_id ORDER BY day) AS returned_on
FROM (SELECT DISTINCT user_id, day FROM views WHERE user_id IS NOT NULL)
QUALIFY alert_day <= DATE '2017-09-06' AND (returned_on IS NULL OR returned_on > alert_day)
