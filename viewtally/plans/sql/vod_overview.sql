WITH modes AS (SELECT unnest(['vod', 'svod', 'tvod']) AS action_type),
marked AS (
    SELECT *, day BETWEEN DATE '2017-06-21' AND DATE '2017-06-27' AS in_week,
        day BETWEEN DATE '2017-06-14' AND DATE '2017-06-20' AS in_week_before,
        bool_or(in_week) OVER (PARTITION BY action_type, user_id) AS came_back,
        count(first_event) OVER (PARTITION BY action_type) AS total
    FROM modes LEFT JOIN views USING (action_type)
),
figures AS (
    SELECT action_type,
        count(first_event)::DOUBLE AS "started-views",
        count(DISTINCT user_id)::DOUBLE AS "total-active-user",
        floor(coalesce(sum(seconds), 0) / 60) AS "total-viewing-time",
        (count(DISTINCT user_id) FILTER (in_week))::DOUBLE AS "weekly-active-user",
        coalesce(sum(seconds) FILTER (in_week) / 60 / nullif("weekly-active-user", 0), 0)
            AS "viewing-time",
        coalesce(count(DISTINCT user_id) FILTER (in_week_before AND NOT came_back)
            / nullif(count(DISTINCT user_id) FILTER (in_week_before), 0), 0) AS "user-hibernation"
    FROM marked GROUP BY action_type
),
slots AS (
    SELECT 'hour-of-day' AS section, hour + 1 AS position, hour::TEXT AS label FROM hours
    UNION ALL
    SELECT 'day-of-week', number, name FROM weekdays
),
sides AS (
    SELECT action_type, tier,
        if(EXISTS (FROM views AS v WHERE v.action_type = u.action_type AND v.user_id = u.user_id),
            'package-viewers', 'package-others') AS section
    FROM (SELECT *, unnest(['vod', 'svod', 'tvod']) AS action_type FROM users) AS u
)
SELECT action_type, section, 1 AS position, NULL::TEXT AS label, NULL::TEXT AS provider,
    NULL::TEXT AS title, value
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (action_type)) INTO NAME section VALUE value)
UNION ALL
SELECT action_type, section, position, label, NULL, NULL, coalesce(count(total) / max(total), 0)
FROM (SELECT *, unnest(['vod', 'svod', 'tvod']) AS action_type FROM slots)
LEFT JOIN (
    SELECT action_type, total, unnest([hour::TEXT, strftime(day, '%a')]) AS label FROM marked
) USING (action_type, label)
GROUP BY ALL
UNION ALL
SELECT action_type, 'top-provider',
    row_number() OVER (PARTITION BY action_type ORDER BY count(*) DESC, channel_name)::INT
        AS position,
    channel_name, NULL, NULL, count(*) / max(total)
FROM marked WHERE channel_name IS NOT NULL
GROUP BY action_type, channel_name
QUALIFY position <= 10
UNION ALL
SELECT action_type, 'top-programs',
    row_number() OVER (
        PARTITION BY action_type ORDER BY count(*) DESC, inventory_id, channel_name
    )::INT AS position,
    inventory_id, channel_name, a.title, count(*)
FROM marked LEFT JOIN asset_metadata AS a USING (inventory_id)
WHERE inventory_id IS NOT NULL
GROUP BY action_type, inventory_id, channel_name, a.title
QUALIFY position <= 20
UNION ALL
SELECT action_type, section, number, tier, NULL, NULL, coalesce((
    SELECT avg((s.tier IS NOT DISTINCT FROM cell.tier)::INT)
    FROM sides AS s WHERE s.action_type = cell.action_type AND s.section = cell.section
), 0)
FROM (
    SELECT *, unnest(['package-viewers', 'package-others']) AS section
    FROM (SELECT *, unnest(['vod', 'svod', 'tvod']) AS action_type FROM tiers)
) AS cell
