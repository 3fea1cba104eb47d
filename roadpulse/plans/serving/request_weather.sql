WITH places AS (
    SELECT request_id AS row_id, lat, lng, asked_at AS moment, INTERVAL 600 SECONDS AS max_age
    FROM risk_requests
)
SELECT
    row_id AS request_id,
    reading_id,
    date_sub('second', fetched_at, moment)::INT AS age_seconds,
    temperature_f,
    coalesce(weather_bucket, 'Unknown') AS weather_bucket
FROM places LEFT JOIN {{fresh_readings}} USING (row_id)
