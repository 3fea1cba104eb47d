SELECT
    {{condition_bucket}} AS weather_bucket,
    count(*) FILTER (severity = 1) AS severity_1,
    count(*) FILTER (severity = 2) AS severity_2,
    count(*) FILTER (severity = 3) AS severity_3,
    count(*) FILTER (severity = 4) AS severity_4,
    count(*) AS total
FROM accidents
GROUP BY ALL
