SELECT
    *,
    lag(accidents, 1) OVER days AS lag1,
    lag(accidents, 7) OVER days AS lag7,
    avg(accidents) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean7,
    avg(accidents) OVER (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean28,
    dayofweek(date)::INT + 1 AS day_of_week,
    month(date)::INT AS month,
    (isodow(date) >= 6)::INT AS is_weekend
FROM {{daily_city_series}}
WINDOW days AS (PARTITION BY place ORDER BY date)
QUALIFY row_number() OVER days > 7
