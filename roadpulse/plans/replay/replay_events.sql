WITH lines AS (
    SELECT
        parsed.*, read_at,
        read_at AT TIME ZONE 'UTC' AT TIME ZONE coalesce(zones.name, 'UTC') AS wall_time
    FROM {{parse_accident_csv}} AS parsed
    JOIN accident_lines USING (line_id)
    LEFT JOIN pg_timezone_names() AS zones ON zones.name = parsed.timezone
)
SELECT
    line_id,
    coalesce(state, '') AS message_key,
    id,
    read_at AS event_time,
    strftime(wall_time, '%Y-%m-%d %H:%M:%S') AS local_time,
    try_cast(start_lat AS DOUBLE) AS lat,
    try_cast(start_lng AS DOUBLE) AS lng,
    city, state, street,
    try_cast(regexp_extract(severity, '^ *([+-]?\d+) *$', 1) AS INT) AS severity_actual,
    try_cast(COLUMNS('^(temperature_f|humidity|visibility_mi|wind_speed_mph)$') AS DOUBLE),
    coalesce(try_cast(precipitation_in AS DOUBLE), 0) AS precipitation_in,
    weather_condition,
    {{condition_bucket}} AS weather_bucket,
    (hour(wall_time) NOT BETWEEN 6 AND 18)::INT AS is_night,
    'historic' AS weather_source,
    (COLUMNS([
        'amenity', 'bump', 'crossing', 'give_way', 'junction', 'no_exit', 'railway', 'roundabout',
        'station', 'stop', 'traffic_calming', 'traffic_signal'
    ]) IS NOT DISTINCT FROM 'True')::INT
FROM lines
WHERE lat IS NOT NULL AND lng IS NOT NULL
