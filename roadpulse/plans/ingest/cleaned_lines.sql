-- The valid line with the lowest line_id of every accident id.
SELECT
    * EXCLUDE (broken_rule),
    year(start_time)::INT AS year,
    month(start_time)::INT AS month,
    hour(start_time)::INT AS hour,
    dayofweek(start_time)::INT + 1 AS day_of_week,
    start_time::DATE AS date,
    date_diff('second', start_time, end_time) / 60 AS duration_min
FROM {{judged_lines}}
WHERE broken_rule IS NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY id)
