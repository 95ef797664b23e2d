WITH counts AS (
    SELECT coalesce(strftime(first_event, '%Y-%m'), 'none') AS month, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (load_date)))
    FROM interactions GROUP BY 1
)
SELECT month, field, row_count, present, present / row_count AS present_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (month, row_count)) INTO NAME field VALUE present)
