WITH periods(period, first_day, last_day) AS (
    VALUES ('day', DATE '2017-08-30', DATE '2017-08-30'),
        ('week', DATE '2017-08-24', DATE '2017-08-30'),
        ('previous week', DATE '2017-08-17', DATE '2017-08-23'),
        ('month', DATE '2017-07-31', DATE '2017-08-29'),
        ('all', DATE '2017-04-01', DATE '2017-09-06')
)
SELECT period, count(first_event) AS started_views, count(DISTINCT user_id) AS viewers,
    coalesce(sum(seconds) / nullif(60 * viewers, 0), 0) AS minutes_per_user,
    coalesce(count(*) FILTER (finished) / nullif(count(runtime), 0), 0) AS completion_ratio
FROM periods
LEFT JOIN (FROM views WHERE user_id IS NOT NULL AND inventory_id IS NOT NULL)
    ON day BETWEEN first_day AND last_day
GROUP BY period
