SELECT if(len(addons) = 0, 'None', array_to_string(addons, ' & ')) AS addon,
    count(*) FILTER (tier = 'T1') AS t1,
    count(*) FILTER (tier = 'T2') AS t2,
    count(*) FILTER (tier = 'T3') AS t3
FROM users
WHERE tier IS NOT NULL
GROUP BY ALL
