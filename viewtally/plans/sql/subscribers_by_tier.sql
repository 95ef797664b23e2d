SELECT name AS tier, count(user_id) AS subscriber_count,
    coalesce(count(user_id) / (SELECT nullif(count(*), 0) FROM users), 0) AS share
FROM (SELECT unnest(['T1', 'T2', 'T3', 'unknown']) AS name)
LEFT JOIN users ON coalesce(tier, 'unknown') = name
GROUP BY name
