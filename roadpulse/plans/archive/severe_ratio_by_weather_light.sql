SELECT
    {{condition_bucket}} AS weather_bucket,
    if(is_night = 1, 'Night', 'Day') AS light,
    count(*) AS accidents,
    avg((severity >= 3)::INT) AS severe_ratio
FROM accidents
GROUP BY ALL
