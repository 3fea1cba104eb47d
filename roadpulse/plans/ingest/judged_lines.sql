-- The well-formed lines with their types, and the first cleaning rule that each breaks.
WITH typed AS (
    SELECT
        line_id, id,
        try_cast(regexp_extract(severity, '^ *([+-]?\d+) *$', 1) AS INT) AS severity,
        try_strptime(
            regexp_extract(COLUMNS('^(start|end)_time$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
            '%Y-%m-%d %H:%M:%S'
        ),
        try_cast(start_lat AS DOUBLE) AS lat,
        try_cast(start_lng AS DOUBLE) AS lng,
        try_cast(distance_mi AS DOUBLE) AS distance_mi,
        trim(COLUMNS('^(street|city|county|state)$'), ' '),
        timezone,
        try_cast(
            COLUMNS('^(temperature_f|humidity|pressure_in|visibility_mi|wind_speed_mph)$') AS DOUBLE
        ),
        coalesce(try_cast(precipitation_in AS DOUBLE), 0) AS precipitation_in,
        weather_condition,
        {{condition_bucket}} AS weather_bucket,
        (sunrise_sunset = 'Night')::INT AS is_night,
        (COLUMNS([
            'amenity', 'bump', 'crossing', 'give_way', 'junction', 'no_exit', 'railway',
            'roundabout', 'station', 'stop', 'traffic_calming', 'traffic_signal'
        ]) = 'True')::INT
    FROM {{parse_accident_csv}}
)
SELECT
    *,
    CASE
        WHEN (severity BETWEEN 1 AND 4) IS NOT TRUE THEN 'severity'
        WHEN start_time IS NULL THEN 'start_time'
        WHEN (lat BETWEEN 18 AND 72 AND lng BETWEEN -180 AND -60) IS NOT TRUE THEN 'location'
        WHEN length(state) IS DISTINCT FROM 2 THEN 'state'
    END AS broken_rule
FROM typed
