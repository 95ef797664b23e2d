WITH stretches AS (
    SELECT DISTINCT user_id, device, epoch_us(first_event) AS starts,
        least(starts + least(duration, 100000000) * 1000000, epoch_us(TIMESTAMP '2017-09-07')) AS ends
    FROM views WHERE user_id IS NOT NULL AND device IS NOT NULL AND duration > 0
), moments AS (
    SELECT user_id, instant, lead(instant) OVER (PARTITION BY user_id ORDER BY instant) - instant
        AS lasts
    FROM (SELECT DISTINCT user_id, unnest([starts, ends]) AS instant FROM stretches)
), active AS (
    SELECT user_id, instant, lasts, count(DISTINCT device) AS devices
    FROM moments JOIN stretches USING (user_id)
    WHERE starts <= instant AND instant < ends
    GROUP BY user_id, instant, lasts
)
SELECT user_id, max(devices)::INT AS peak_devices,
    make_timestamp(first(instant ORDER BY devices DESC, instant)) AS peak_at,
    sum(lasts)::DOUBLE / 1000000 AS active_seconds,
    sum(lasts) FILTER (devices > 1)::DOUBLE / 1000000 AS shared_seconds
FROM active GROUP BY user_id HAVING max(devices) > 1
