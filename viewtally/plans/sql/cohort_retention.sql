WITH members AS (
    SELECT user_id, week_end AS cohort_week
    FROM users JOIN fridays ON first_activity::DATE BETWEEN week_end - 6 AND week_end
)
SELECT cohort_week, ((week_end - cohort_week) // 7)::INT AS week_offset, count(*) AS cohort_size,
    count(watched) AS active, count(watched) / count(*) AS retention
FROM members JOIN fridays ON week_end >= cohort_week
LEFT JOIN (SELECT DISTINCT week_end, user_id, true AS watched FROM views) USING (week_end, user_id)
GROUP BY ALL
