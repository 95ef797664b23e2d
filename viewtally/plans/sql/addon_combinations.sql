SELECT array_to_string(addons, ' & ') AS addon, count(*) AS subscriber_count,
    count(*) / sum(count(*)) OVER () AS share
FROM users
WHERE len(addons) > 0
GROUP BY 1
