WITH places AS (
    SELECT *, message_id AS row_id, event_time AS moment, INTERVAL 900 SECONDS AS max_age
    FROM {{live_events}}
)
SELECT
    message_id, event_time, reading_id,
    if(reading_id IS NULL, places.weather_bucket, live.weather_bucket) AS weather_bucket,
    if(reading_id IS NULL, places.temperature_f, live.temperature_f) AS temperature_f
FROM places LEFT JOIN {{fresh_readings}} AS live USING (row_id)
