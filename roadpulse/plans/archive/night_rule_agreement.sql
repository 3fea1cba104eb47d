WITH opinions AS (
    SELECT
        state, month(start_time)::INT AS month,
        is_night = 1 AS flag,
        hour(start_time) NOT BETWEEN 6 AND 18 AS clock
    FROM accidents
)
SELECT
    state, month,
    count(*) FILTER (flag AND clock) AS both_night,
    count(*) FILTER (NOT flag AND NOT clock) AS both_day,
    count(*) FILTER (flag AND NOT clock) AS flag_only,
    count(*) FILTER (NOT flag AND clock) AS clock_only,
    count(*) FILTER (flag IS NULL) AS unknown,
    avg((flag = clock)::INT) AS agreement
FROM opinions
GROUP BY state, month
