SELECT status,
    if(status IN ('no_time', 'out_of_span'), 'none', strftime(first_event, '%Y-%m')) AS month,
    count(*) AS row_count, count(DISTINCT user_id) AS viewers,
    coalesce(sum(duration), 0)::BIGINT AS total_seconds
FROM (
    SELECT *, CASE
        WHEN first_event IS NULL THEN 'no_time'
        WHEN first_event < TIMESTAMP '2017-04-01' OR first_event >= TIMESTAMP '2017-09-07'
            THEN 'out_of_span'
        WHEN user_id IS NULL THEN 'no_user'
        WHEN inventory_id IS NULL THEN 'no_content'
        ELSE 'ok' END AS status
    FROM interactions
)
GROUP BY ALL
