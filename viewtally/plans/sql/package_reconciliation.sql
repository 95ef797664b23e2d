WITH codes AS (
    SELECT split_part(line, ';', 1) AS user_id, split_part(line, ';', 2) AS code
    FROM package_lines WHERE len(string_split(line, ';')) = 2
), billed AS (
    SELECT user_id,
        max(CASE WHEN contains(code, '_T3') THEN 'T3' WHEN contains(code, '_T2') THEN 'T2'
                 ELSE 'T1' END) AS billed_tier,
        list_sort(list_distinct(flatten(list([
            name FOR name IN ['FILM', 'JUNIOR', 'SPORT', 'WORLD']
            IF contains(code, name) AND NOT (name = 'SPORT' AND contains(code, 'SPORT_B'))
        ])))) AS billed_addons
    FROM codes GROUP BY user_id
)
SELECT user_id,
    CASE WHEN billed_tier IS NULL THEN 'not_billed'
         WHEN source_rows IS NULL THEN 'not_listed'
         WHEN billed_tier IS DISTINCT FROM tier AND billed_addons <> addons THEN 'tier_and_addons'
         WHEN billed_tier IS DISTINCT FROM tier THEN 'tier'
         WHEN billed_addons <> addons THEN 'addons' END AS finding,
    billed_tier, tier AS listed_tier, billed_addons, addons AS listed_addons
FROM billed FULL JOIN users USING (user_id)
WHERE finding IS NOT NULL
