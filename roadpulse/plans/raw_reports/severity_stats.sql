WITH keyed AS (
    SELECT severity, weather_bucket AS weather, state, city || ', ' || state AS city, hour
    FROM {{accepted_lines}}
)
SELECT
    group_by, group_key,
    count(*) AS accidents,
    avg(severity) AS avg_severity,
    avg((severity >= 3)::INT) AS severe_ratio
FROM keyed UNPIVOT (group_key FOR group_by IN (weather, state, city, hour))
GROUP BY ALL
