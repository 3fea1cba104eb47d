WITH places AS (
    SELECT *, line_id AS row_id, event_time AS moment, INTERVAL 900 SECONDS AS max_age
    FROM {{replay_events}}
),
live AS {{fresh_readings}}
SELECT
    line_id, id, event_time, reading_id,
    live.temperature_f, live.humidity, live.visibility_mi, live.wind_speed_mph,
    live.precipitation_in, live.weather_bucket AS weather_condition, live.weather_bucket,
    live.is_night, 'live' AS weather_source
FROM places JOIN live USING (row_id)
UNION ALL
SELECT
    line_id, id, event_time, NULL,
    temperature_f, humidity, visibility_mi, wind_speed_mph,
    precipitation_in, weather_condition, weather_bucket,
    is_night, weather_source
FROM places ANTI JOIN live USING (row_id)
