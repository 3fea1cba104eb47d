WITH placed AS (
    SELECT coalesce(city || ', ' || state, state) AS place, start_time::DATE AS date FROM accidents
),
busiest AS (
    SELECT place, min(date) AS first_day, max(date) AS last_day
    FROM placed
    GROUP BY place
    ORDER BY count(*) DESC, place
    LIMIT 25
),
days AS (
    SELECT *, unnest(generate_series(first_day, open_day, INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT *, max(last_day) OVER () + 1 AS open_day FROM busiest)
)
SELECT place, date, if(date = open_day, NULL, count(placed.place)) AS accidents
FROM days LEFT JOIN placed USING (place, date)
GROUP BY place, date, open_day
