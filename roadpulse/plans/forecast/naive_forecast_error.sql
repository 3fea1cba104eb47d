WITH test_days AS (
    SELECT place, accidents - lag7 AS error
    FROM {{daily_lag_features}}
    WHERE accidents IS NOT NULL
    QUALIFY date > max(date) OVER () - 90
)
SELECT place, count(*) AS days, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM test_days
GROUP BY ROLLUP (place)
